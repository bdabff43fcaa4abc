-- the five most recorded questions per clinic
WITH c AS (SELECT location_id, concept_id, count(DISTINCT obs_id) AS n_obs FROM obs
           WHERE location_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY n_obs DESC, concept_id ASC) AS rnk FROM c)
SELECT location_id, CAST(rnk AS INTEGER) AS rank, concept_id, n_obs FROM r WHERE rnk <= 5
