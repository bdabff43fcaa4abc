-- packed encounters of the oncology forms
SELECT encounter_id, person_id, encounter_type, location_id, encounter_datetime, date_created, obs
FROM flat_obs WHERE encounter_type IN (38, 39)
