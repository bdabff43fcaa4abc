-- observations that cannot be tied to an encounter
SELECT DISTINCT ON (obs_id) obs_id, encounter_id, person_id, concept_id,
       CASE WHEN encounter_id IS NULL THEN 'no_encounter_id' ELSE 'unknown_encounter' END AS reason
FROM obs
WHERE encounter_id IS NULL OR encounter_id NOT IN (SELECT encounter_id FROM encounters)
ORDER BY obs_id
