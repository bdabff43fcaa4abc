-- patients past their last scheduled return by more than 90 days as of 2025-01-01
WITH s AS (SELECT DISTINCT ON (obs_id) obs_id, encounter_id, value_datetime FROM obs
           WHERE concept_id = 5096 AND value_datetime IS NOT NULL ORDER BY obs_id),
j AS (SELECT s.obs_id, s.encounter_id, e.patient_id, e.encounter_datetime, CAST(s.value_datetime AS DATE) AS scheduled_date
      FROM s JOIN encounters e ON s.encounter_id = e.encounter_id),
lv AS (SELECT patient_id, max(encounter_datetime) AS last_visit FROM encounters GROUP BY patient_id),
ls AS (SELECT patient_id, max(scheduled_date) AS last_scheduled FROM j GROUP BY patient_id)
SELECT lv.patient_id, lv.last_visit, ls.last_scheduled,
       CAST(date_diff('day', ls.last_scheduled, DATE '2025-01-01') AS INTEGER) AS days_overdue
FROM lv JOIN ls ON lv.patient_id = ls.patient_id
WHERE ls.last_scheduled + INTERVAL 90 DAY < DATE '2025-01-01' AND CAST(lv.last_visit AS DATE) < ls.last_scheduled
