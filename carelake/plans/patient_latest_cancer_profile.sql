-- each oncology patient's latest oncology encounter, decoded
WITH latest AS (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC),
c AS (SELECT * FROM latest WHERE encounter_type IN (38, 39)),
f AS (SELECT DISTINCT ON (person_id) * FROM c ORDER BY person_id, encounter_datetime DESC, encounter_id DESC)
SELECT f.person_id, f.encounter_id AS last_encounter_id, f.encounter_datetime AS last_encounter_datetime,
       (SELECT min(r.code) FROM codebook r
        WHERE r.report_column = 'cancer_type' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS cancer_type,
       (SELECT min(r.code) FROM codebook r
        WHERE r.report_column = 'cancer_stage' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS cancer_stage,
       (SELECT min(r.code) FROM codebook r
        WHERE r.report_column = 'treatment_plan' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS treatment_plan
FROM f
