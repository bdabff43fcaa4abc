-- chain-ladder estimate of each clinic's monthly encounters, seen on 2024-10-01
WITH u AS (
  SELECT location_id, CAST(date_trunc('month', encounter_datetime) AS DATE) AS month,
         date_diff('month', encounter_datetime, TIMESTAMP '2024-09-15') AS age,
         greatest(date_diff('month', encounter_datetime, date_created), 0) AS delay
  FROM encounters WHERE encounter_datetime < TIMESTAMP '2024-10-01' AND date_created < TIMESTAMP '2024-10-01'
),
f AS (
  SELECT d, count(*) FILTER (delay <= d) AS upto, count(*) FILTER (delay < d) AS before
  FROM range(1, 1000) r(d) JOIN u ON age >= d GROUP BY d
),
m AS (SELECT location_id, month, age, count(*) AS n_entered FROM u GROUP BY ALL)
SELECT location_id, month, n_entered,
       n_entered * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE upto / before END) FROM f WHERE d > age), 1) AS expected
FROM m
