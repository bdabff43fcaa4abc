-- encounters at which nothing was recorded
SELECT encounter_id, patient_id, encounter_type, encounter_datetime FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id)
