-- distinct observations per day and clinic
SELECT CAST(obs_datetime AS DATE) AS obs_date, location_id, count(DISTINCT obs_id) AS n_obs
FROM obs GROUP BY 1, 2
