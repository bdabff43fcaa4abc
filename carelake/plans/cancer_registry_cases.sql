-- one record per patient and cancer type, each field from the earliest encounter that has it
WITH latest AS (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC),
codes AS (
  SELECT l.encounter_id, r.report_column, min(r.code) AS code
  FROM latest l JOIN codebook r
    ON r.report_column IN ('cancer_type', 'method_of_diagnosis', 'cancer_stage', 'treatment_plan')
   AND contains(l.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')
  WHERE l.encounter_type IN (38, 39) GROUP BY ALL
),
dates AS (
  SELECT encounter_id, min(try_cast(left(v, 10) AS DATE)) AS diagnosed
  FROM (
    SELECT encounter_id, unnest(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!')) AS token
    FROM latest WHERE starts_with(obs, '!!') AND ends_with(obs, '!!') AND length(obs) >= 4
  ) t, LATERAL (SELECT substring(token, 6) AS v)
  WHERE starts_with(token, '9728=') AND regexp_full_match(left(v, 10), '\d{4}-\d{2}-\d{2}')
  GROUP BY encounter_id
),
e AS (
  SELECT l.person_id, l.encounter_id, l.encounter_datetime AS t, c.code AS cancer_type, m.code AS method, s.code AS stage, p.code AS plan, diagnosed
  FROM latest l JOIN codes c ON c.encounter_id = l.encounter_id AND c.report_column = 'cancer_type'
  LEFT JOIN codes m ON m.encounter_id = l.encounter_id AND m.report_column = 'method_of_diagnosis'
  LEFT JOIN codes s ON s.encounter_id = l.encounter_id AND s.report_column = 'cancer_stage'
  LEFT JOIN codes p ON p.encounter_id = l.encounter_id AND p.report_column = 'treatment_plan'
  LEFT JOIN dates d ON d.encounter_id = l.encounter_id
)
SELECT person_id, cancer_type, count(*) AS n_encounters, min(t) AS first_recorded, min(diagnosed) AS diagnosis_date,
       first(method ORDER BY t, encounter_id) FILTER (method IS NOT NULL) AS method_of_diagnosis,
       first(stage ORDER BY t, encounter_id) FILTER (stage IS NOT NULL) AS cancer_stage,
       first(plan ORDER BY t, encounter_id) FILTER (plan IS NOT NULL) AS treatment_plan,
       (SELECT max(encounter_datetime) FROM encounters x WHERE x.patient_id = person_id) AS last_contact
FROM e GROUP BY person_id, cancer_type
