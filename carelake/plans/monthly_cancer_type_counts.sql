-- oncology encounters and patients per month and decoded cancer type
WITH latest AS (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC),
f AS (SELECT * FROM latest WHERE encounter_type IN (38, 39)),
d AS (SELECT f.person_id, f.encounter_datetime, (SELECT min(r.code) FROM codebook r
        WHERE r.report_column = 'cancer_type' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS cancer_type FROM f)
SELECT CAST(date_trunc('month', encounter_datetime) AS DATE) AS month, cancer_type,
       count(*) AS n_encounters, count(DISTINCT person_id) AS n_patients
FROM d GROUP BY 1, 2
