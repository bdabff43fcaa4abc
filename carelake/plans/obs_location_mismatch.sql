-- observations recorded at another clinic than their encounter
SELECT DISTINCT ON (o.obs_id) o.obs_id, o.encounter_id, o.location_id AS obs_location_id, e.location_id AS encounter_location_id
FROM obs o JOIN encounters e ON o.encounter_id = e.encounter_id
WHERE o.location_id IS DISTINCT FROM e.location_id
ORDER BY o.obs_id
