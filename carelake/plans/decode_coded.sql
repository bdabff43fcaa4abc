-- cancer_type: smallest code whose answer token occurs in the packed string
SELECT f.encounter_id, f.date_created,
       (SELECT min(r.code) FROM codebook r
        WHERE r.report_column = 'cancer_type' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')) AS code
FROM flat_obs f
