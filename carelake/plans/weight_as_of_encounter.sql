-- each encounter's latest body weight at or before it
WITH w AS (SELECT DISTINCT ON (obs_id) obs_id, person_id, obs_datetime, value_numeric FROM obs
           WHERE concept_id = 20001 AND value_numeric IS NOT NULL ORDER BY obs_id),
m AS (
  SELECT e.encounter_id, e.patient_id, w.obs_id, w.value_numeric, w.obs_datetime,
         row_number() OVER (PARTITION BY e.encounter_id ORDER BY w.obs_datetime DESC NULLS LAST, w.obs_id DESC NULLS LAST) AS rn
  FROM encounters e LEFT JOIN w ON w.person_id = e.patient_id AND w.obs_datetime <= e.encounter_datetime
)
SELECT encounter_id, patient_id, obs_id AS weight_obs_id, value_numeric AS weight_kg, obs_datetime AS weight_datetime
FROM m WHERE rn = 1
