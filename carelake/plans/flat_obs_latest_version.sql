-- each encounter's latest packed version
SELECT encounter_id, person_id, encounter_type, location_id, encounter_datetime, date_created, obs
FROM (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC)
