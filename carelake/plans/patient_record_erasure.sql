-- rows that erasing patient 999 removes from each table
WITH k AS (
  SELECT encounter_id, coalesce(patient_id = 999, false) AS gone FROM encounters
  UNION ALL SELECT encounter_id, coalesce(person_id = 999, false) FROM flat_obs
),
g AS (SELECT encounter_id FROM k WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING bool_and(gone)),
n AS (
  SELECT 'encounters' AS table_name, count(*) AS n_before, count(*) FILTER (patient_id = 999) AS n_removed FROM encounters
  UNION ALL SELECT 'obs', count(*), count(*) FILTER (person_id = 999) FROM obs
  UNION ALL SELECT 'flat_obs', count(*), count(*) FILTER (person_id = 999) FROM flat_obs
  UNION ALL SELECT 'loaded_encounters', count(*), count(*) FILTER (encounter_id IN (SELECT encounter_id FROM g)) FROM loaded_encounters
)
SELECT table_name, n_before, n_removed, n_before - n_removed AS n_after FROM n
