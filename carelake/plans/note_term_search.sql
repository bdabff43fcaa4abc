-- free-text observations mentioning 'biopsy', any case
SELECT DISTINCT ON (obs_id) obs_id, person_id, encounter_id, concept_id FROM obs
WHERE contains(lower(value_text), 'biopsy') ORDER BY obs_id
