-- every weight with the previous weight and the change
WITH w AS (SELECT DISTINCT ON (obs_id) obs_id, person_id, obs_datetime, value_numeric FROM obs
           WHERE concept_id = 20001 AND value_numeric IS NOT NULL AND NOT isnan(value_numeric) ORDER BY obs_id)
SELECT obs_id, person_id, obs_datetime, value_numeric AS weight_kg,
       lag(value_numeric) OVER v AS prev_weight_kg, value_numeric - lag(value_numeric) OVER v AS change_kg
FROM w WINDOW v AS (PARTITION BY person_id ORDER BY obs_datetime, obs_id)
