-- the extract for encounter ids 42 and 43
SELECT o.encounter_id, o.location_id, o.obs_id, o.person_id, e.patient_id, o.concept_id,
       o.obs_datetime, o.value_group_id, o.value_coded, o.value_coded_name_id, o.value_drug,
       o.value_datetime, o.value_numeric, o.value_modifier, o.value_text,
       e.encounter_datetime, e.visit_id
FROM obs o LEFT JOIN encounters e ON o.encounter_id = e.encounter_id
WHERE o.encounter_id IN (42, 43)
