-- each patient's encounters numbered in time order
SELECT encounter_id, patient_id, CAST(row_number() OVER w AS INTEGER) AS visit_number,
       lag(encounter_id) OVER w AS prev_encounter_id,
       CAST(date_diff('day', CAST(lag(encounter_datetime) OVER w AS DATE), CAST(encounter_datetime AS DATE)) AS INTEGER) AS days_since_prev
FROM encounters
WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id)
