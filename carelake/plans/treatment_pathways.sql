-- the order in which patients first receive each drug
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
o AS (
  SELECT s.person_id, s.obs_datetime,
         (SELECT c.value_coded FROM d c WHERE c.value_group_id = s.obs_id AND c.concept_id = 9918 ORDER BY c.obs_id LIMIT 1) AS drug
  FROM d s WHERE s.concept_id = 40001
),
f AS (SELECT person_id, drug, min(obs_datetime) AS t FROM o WHERE drug IS NOT NULL GROUP BY person_id, drug),
p AS (
  SELECT person_id, string_agg(CAST(drug AS VARCHAR), '>' ORDER BY t, drug) AS pathway, CAST(count(*) AS INTEGER) AS n_drugs
  FROM f GROUP BY person_id
)
SELECT pathway, n_drugs, count(*) AS n_patients FROM p GROUP BY pathway, n_drugs
