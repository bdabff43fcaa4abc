-- encounters recording both questions of a pair
WITH d AS (SELECT DISTINCT encounter_id, concept_id FROM obs WHERE encounter_id IS NOT NULL)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS n_encounters
FROM d a JOIN d b ON a.encounter_id = b.encounter_id AND a.concept_id < b.concept_id
GROUP BY 1, 2
