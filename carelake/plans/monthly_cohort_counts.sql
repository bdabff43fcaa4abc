-- oncology encounters, patients and new patients per month
WITH onc AS (SELECT patient_id, encounter_datetime, CAST(date_trunc('month', encounter_datetime) AS DATE) AS month
             FROM encounters WHERE encounter_type IN (38, 39)),
first AS (SELECT patient_id, CAST(date_trunc('month', min(encounter_datetime)) AS DATE) AS month FROM onc GROUP BY patient_id),
new AS (SELECT month, count(*) AS n FROM first GROUP BY month)
SELECT o.month, count(*) AS n_encounters, count(DISTINCT o.patient_id) AS n_patients,
       COALESCE(any_value(new.n), 0) AS n_new_patients
FROM onc o LEFT JOIN new ON new.month = o.month GROUP BY o.month
