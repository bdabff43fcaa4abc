-- drug orders with their own drug, dose and route
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
o AS (SELECT obs_id, encounter_id, person_id, obs_datetime, value_group_id FROM d WHERE concept_id = 40001),
orders AS (
  SELECT o.obs_id AS order_obs_id, o.encounter_id, o.person_id, o.obs_datetime,
         (SELECT c.value_coded FROM d c WHERE c.value_group_id = o.obs_id AND c.concept_id = 9918 ORDER BY c.obs_id LIMIT 1) AS drug,
         (SELECT c.value_numeric FROM d c WHERE c.value_group_id = o.obs_id AND c.concept_id = 1899 ORDER BY c.obs_id LIMIT 1) AS dose_mg,
         (SELECT c.value_coded FROM d c WHERE c.value_group_id = o.obs_id AND c.concept_id = 7463 ORDER BY c.obs_id LIMIT 1) AS route,
         o.value_group_id AS regimen_obs_id
  FROM o
)
SELECT * FROM orders
