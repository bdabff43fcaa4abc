-- each patient's latest numeric value per question
SELECT DISTINCT ON (person_id, concept_id) person_id, concept_id, obs_id, obs_datetime, value_numeric
FROM obs WHERE value_numeric IS NOT NULL AND NOT isnan(value_numeric)
ORDER BY person_id, concept_id, obs_datetime DESC, obs_id DESC
