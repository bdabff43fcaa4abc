-- one row per observation id
SELECT obs_id, person_id, encounter_id, location_id, concept_id, obs_datetime, value_group_id, value_coded,
       value_coded_name_id, value_drug, value_datetime, value_numeric, value_modifier, value_text, date_created
FROM (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id)
