-- Kaplan-Meier retention of oncology patients per latest cancer type, seen on 2025-01-01
WITH latest AS (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC),
f AS (
  SELECT DISTINCT ON (person_id) * FROM latest WHERE encounter_type IN (38, 39)
  ORDER BY person_id, encounter_datetime DESC, encounter_id DESC
),
profile AS (
  SELECT person_id,
         (SELECT min(r.code) FROM codebook r
          WHERE r.report_column = 'cancer_type' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS cancer_type
  FROM f
),
p AS (
  SELECT patient_id, min(CAST(encounter_datetime AS DATE)) FILTER (encounter_type IN (38, 39)) AS f, max(CAST(encounter_datetime AS DATE)) AS l
  FROM encounters WHERE encounter_datetime < TIMESTAMP '2025-01-01' GROUP BY patient_id
),
t AS (
  SELECT cancer_type, l - f AS days, (l + 180 < DATE '2025-01-01') AS lost
  FROM p LEFT JOIN profile ON person_id = patient_id WHERE f IS NOT NULL
),
d AS (
  SELECT a.cancer_type, a.days, count(*) FILTER (a.lost) AS n_lost,
         (SELECT count(*) FROM t b WHERE b.cancer_type IS NOT DISTINCT FROM a.cancer_type AND b.days >= a.days) AS n_at_risk
  FROM t a GROUP BY a.cancer_type, a.days
)
SELECT cancer_type, CAST(days AS INTEGER) AS days, n_at_risk, n_lost,
       product(1 - n_lost / n_at_risk) OVER (PARTITION BY cancer_type ORDER BY days) AS retained
FROM d WHERE n_lost > 0
