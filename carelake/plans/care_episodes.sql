-- episodes of care separated by gaps over 180 days
WITH s AS (
  SELECT patient_id, encounter_id, encounter_datetime,
         CASE WHEN lag(encounter_datetime) OVER w IS NULL
                OR encounter_datetime > lag(encounter_datetime) OVER w + INTERVAL 180 DAY THEN 1 ELSE 0 END AS new_ep
  FROM encounters WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id)
), e AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM s
)
SELECT patient_id, CAST(ep AS INTEGER) AS episode_no, min(encounter_datetime) AS start_time,
       max(encounter_datetime) AS end_time, count(*) AS n_encounters
FROM e GROUP BY patient_id, ep
