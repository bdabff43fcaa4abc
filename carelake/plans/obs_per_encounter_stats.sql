-- per encounter: distinct observations and questions
SELECT e.encounter_id, e.encounter_type, count(DISTINCT o.obs_id) AS n_obs, count(DISTINCT o.concept_id) AS n_concepts
FROM encounters e LEFT JOIN obs o ON o.encounter_id = e.encounter_id
GROUP BY e.encounter_id, e.encounter_type
