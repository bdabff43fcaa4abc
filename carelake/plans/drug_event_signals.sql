-- how often each coded finding follows a drug within 30 days, against the other drugs
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
o AS (
  SELECT DISTINCT s.person_id, CAST(s.obs_datetime AS DATE) AS day,
         (SELECT c.value_coded FROM d c WHERE c.value_group_id = s.obs_id AND c.concept_id = 9918 ORDER BY c.obs_id LIMIT 1) AS drug
  FROM d s WHERE s.concept_id = 40001
),
x AS (SELECT DISTINCT person_id, drug FROM o WHERE drug IS NOT NULL),
f AS (
  SELECT DISTINCT o.person_id, o.drug, b.concept_id, b.value_coded
  FROM o JOIN obs b ON b.person_id = o.person_id AND CAST(b.obs_datetime AS DATE) - o.day BETWEEN 1 AND 30
  WHERE o.drug IS NOT NULL AND b.value_coded IS NOT NULL AND b.concept_id NOT IN (9918, 7463)
),
r AS (
  SELECT drug, concept_id, value_coded, count(*) AS n_exposed_with,
         (SELECT count(*) FROM x WHERE x.drug = f.drug) AS n_exposed,
         (SELECT count(DISTINCT person_id) FROM x) AS n_persons
  FROM f GROUP BY drug, concept_id, value_coded
),
a AS (SELECT DISTINCT person_id, concept_id, value_coded FROM f),
w AS (
  SELECT r.drug, r.concept_id, r.value_coded, count(a.person_id) AS n_others_with
  FROM r LEFT JOIN a ON a.concept_id = r.concept_id AND a.value_coded = r.value_coded
    AND NOT EXISTS (SELECT 1 FROM x WHERE x.person_id = a.person_id AND x.drug = r.drug)
  GROUP BY ALL
)
SELECT drug, concept_id, value_coded, n_exposed, n_exposed_with, n_persons - n_exposed AS n_others, n_others_with,
       CASE WHEN n_others_with > 0 THEN n_exposed_with / n_exposed / (n_others_with / (n_persons - n_exposed)) END AS ratio
FROM r JOIN w USING (drug, concept_id, value_coded)
