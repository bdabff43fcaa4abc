-- each patient's latest appointment, and whether anything was observed on a later day
WITH a AS (
  SELECT DISTINCT ON (person_id) person_id, obs_id, location_id, CAST(value_datetime AS DATE) AS scheduled_date, obs_datetime
  FROM obs WHERE concept_id = 5096 AND value_datetime IS NOT NULL
  ORDER BY person_id, obs_datetime DESC, obs_id DESC
)
SELECT person_id, obs_id, location_id, scheduled_date,
       EXISTS (SELECT 1 FROM obs o WHERE o.person_id = a.person_id AND CAST(o.obs_datetime AS DATE) > CAST(a.obs_datetime AS DATE)) AS seen_since
FROM a
