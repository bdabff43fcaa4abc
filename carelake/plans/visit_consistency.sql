-- per visit: encounters, patients and whether they are mixed
SELECT visit_id, count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients,
       min(encounter_datetime) AS first_encounter, max(encounter_datetime) AS last_encounter,
       count(DISTINCT patient_id) > 1 AS mixed
FROM encounters WHERE visit_id IS NOT NULL GROUP BY visit_id
