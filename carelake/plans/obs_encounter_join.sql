-- every observation with all of its encounter's columns
SELECT o.*, e.encounter_id AS enc_encounter_id, e.patient_id AS enc_patient_id, e.encounter_type AS enc_encounter_type,
       e.location_id AS enc_location_id, e.encounter_datetime AS enc_encounter_datetime, e.visit_id AS enc_visit_id,
       e.date_created AS enc_date_created
FROM obs o LEFT JOIN encounters e ON o.encounter_id = e.encounter_id
