-- coded answers per question, flagged when the codebook lists the pair
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs WHERE value_coded IS NOT NULL ORDER BY obs_id),
listed AS (SELECT DISTINCT concept_id, answer_id FROM codebook WHERE answer_id IS NOT NULL),
g AS (SELECT concept_id, value_coded, count(*) AS n_obs, count(DISTINCT person_id) AS n_patients FROM d GROUP BY 1, 2)
SELECT g.concept_id, g.value_coded, g.n_obs, g.n_patients, l.answer_id IS NOT NULL AS in_codebook
FROM g LEFT JOIN listed l ON l.concept_id = g.concept_id AND l.answer_id = g.value_coded
