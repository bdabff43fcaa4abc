-- per patient: encounters, oncology encounters, first and last contact
SELECT patient_id, count(*) AS n_encounters, count(*) FILTER (WHERE encounter_type IN (38, 39)) AS n_oncology,
       min(encounter_datetime) AS first_encounter, max(encounter_datetime) AS last_encounter
FROM encounters GROUP BY patient_id
