-- other_cancer: the question's values where a token exists, else NULL
WITH c AS (SELECT DISTINCT CAST(concept_id AS VARCHAR) || '=' AS head FROM codebook WHERE report_column = 'other_cancer'),
v AS (
  SELECT f.encounter_id, f.date_created, f.obs,
         CASE WHEN starts_with(f.obs, '!!') AND ends_with(f.obs, '!!') THEN
           list_transform(
             list_filter(string_split(substring(f.obs, 3, length(f.obs) - 4), '!! ## !!'), lambda p: starts_with(p, c.head)),
             lambda p: substring(p, length(c.head) + 1))
         END AS vals
  FROM flat_obs f CROSS JOIN c
)
SELECT encounter_id, date_created, CASE WHEN len(vals) > 0 THEN vals END AS vals FROM v
