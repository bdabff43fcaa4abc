-- cohort answers to coded report questions that the codebook does not list
WITH cohort AS (SELECT obs FROM flat_obs WHERE encounter_type IN (38, 39) AND starts_with(obs, '!!') AND ends_with(obs, '!!')),
p AS (SELECT unnest(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!')) AS p FROM cohort),
t AS (SELECT substring(p, 1, strpos(p, '=') - 1) AS ct, substring(p, strpos(p, '=') + 1) AS val FROM p WHERE strpos(p, '=') > 0),
cols AS (SELECT DISTINCT report_column, concept_id FROM codebook WHERE value_kind = 'coded')
SELECT c.report_column, c.concept_id, t.val AS value, count(*) AS n_tokens
FROM t JOIN cols c ON t.ct = CAST(c.concept_id AS VARCHAR)
WHERE NOT EXISTS (SELECT 1 FROM codebook r WHERE r.report_column = c.report_column AND CAST(r.answer_id AS VARCHAR) = t.val)
GROUP BY c.report_column, c.concept_id, t.val
