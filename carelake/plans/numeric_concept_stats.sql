-- summary statistics of numeric answers per question
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs WHERE value_numeric IS NOT NULL AND NOT isnan(value_numeric) ORDER BY obs_id)
SELECT concept_id, count(*) AS n, min(value_numeric) AS min_value, max(value_numeric) AS max_value,
       avg(value_numeric) AS mean_value, stddev_samp(value_numeric) AS stddev_value
FROM d GROUP BY concept_id
