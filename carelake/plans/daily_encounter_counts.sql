-- encounters and patients per day, clinic and form type
SELECT CAST(encounter_datetime AS DATE) AS visit_date, location_id, encounter_type,
       count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients
FROM encounters GROUP BY 1, 2, 3
