-- concept texts of tokens that the dictionary does not know
WITH f AS (SELECT row_number() OVER () AS rid, obs FROM flat_obs WHERE starts_with(obs, '!!') AND ends_with(obs, '!!')),
p AS (SELECT rid, unnest(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!')) AS p FROM f),
t AS (SELECT rid, substring(p, 1, strpos(p, '=') - 1) AS ct FROM p WHERE strpos(p, '=') > 0),
u AS (
  SELECT rid, ct FROM t
  WHERE NOT regexp_full_match(ct, '[0-9]{1,9}')
     OR TRY_CAST(ct AS BIGINT) NOT IN (SELECT concept_id FROM concepts)
)
SELECT ct AS concept_text, count(*) AS n_tokens, count(DISTINCT rid) AS n_rows FROM u GROUP BY ct
