-- each scheduled return against the next actual visit
WITH s AS (SELECT DISTINCT ON (obs_id) obs_id, encounter_id, value_datetime FROM obs
           WHERE concept_id = 5096 AND value_datetime IS NOT NULL ORDER BY obs_id),
j AS (SELECT s.obs_id, s.encounter_id, e.patient_id, e.encounter_datetime, CAST(s.value_datetime AS DATE) AS scheduled_date
      FROM s JOIN encounters e ON s.encounter_id = e.encounter_id),
n AS (
  SELECT j.*, (SELECT CAST(min(e2.encounter_datetime) AS DATE) FROM encounters e2
               WHERE e2.patient_id = j.patient_id AND e2.encounter_datetime > j.encounter_datetime) AS next_visit_date
  FROM j
)
SELECT obs_id, encounter_id, patient_id, scheduled_date, next_visit_date,
       CAST(date_diff('day', scheduled_date, next_visit_date) AS INTEGER) AS days_late
FROM n
