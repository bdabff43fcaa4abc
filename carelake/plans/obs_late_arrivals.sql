-- per clinic and month: observations and late entries
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id)
SELECT location_id, CAST(date_trunc('month', obs_datetime) AS DATE) AS month, count(*) AS n_obs,
       count(*) FILTER (WHERE date_created > obs_datetime + INTERVAL 7 DAY) AS n_late
FROM d GROUP BY 1, 2
