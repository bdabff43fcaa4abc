-- oncology encounters selected in the source
SELECT encounter_id, patient_id, encounter_datetime FROM encounters WHERE encounter_type IN (38, 39)
