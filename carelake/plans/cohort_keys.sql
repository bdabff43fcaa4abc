-- keys of the oncology packed rows, duplicates kept
SELECT person_id, encounter_id FROM flat_obs WHERE encounter_type IN (38, 39)
