-- the patient's encounter nearest in time to each observation without one
WITH o AS (
  SELECT DISTINCT ON (obs_id) obs_id, person_id, obs_datetime FROM obs
  WHERE encounter_id IS NULL OR encounter_id NOT IN (SELECT encounter_id FROM encounters)
)
SELECT DISTINCT ON (o.obs_id) o.obs_id, o.person_id, o.obs_datetime,
       e.encounter_id AS proposed_encounter_id, e.encounter_datetime AS proposed_datetime
FROM o LEFT JOIN encounters e ON e.patient_id = o.person_id
ORDER BY o.obs_id, abs(epoch_us(e.encounter_datetime) - epoch_us(o.obs_datetime)), e.encounter_datetime, e.encounter_id
