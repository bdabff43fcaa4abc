-- one packed string per encounter from distinct observations
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs WHERE encounter_id IS NOT NULL ORDER BY obs_id),
v AS (
  SELECT encounter_id, concept_id, obs_id,
         COALESCE(CAST(value_coded AS VARCHAR), strftime(value_datetime, '%Y-%m-%d'),
                  printf('%.4f', value_numeric + 0.0), value_text) AS val
  FROM d
)
SELECT encounter_id,
       string_agg('!!' || CAST(concept_id AS VARCHAR) || '=' || val || '!!', ' ## '
                  ORDER BY concept_id, obs_id, '!!' || CAST(concept_id AS VARCHAR) || '=' || val || '!!') AS obs
FROM v WHERE val IS NOT NULL
GROUP BY encounter_id
