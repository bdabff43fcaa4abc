-- one row per token of every packed row
WITH t AS (
  SELECT encounter_id, person_id, date_created, string_split(substring(obs, 3, length(obs) - 4), '!! ## !!') AS pieces
  FROM flat_obs WHERE starts_with(obs, '!!') AND ends_with(obs, '!!')
), u AS (
  SELECT encounter_id, person_id, date_created, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS p FROM t
)
SELECT encounter_id, person_id, date_created, CAST(pos AS INTEGER) AS position,
       CASE WHEN regexp_full_match(substring(p, 1, strpos(p, '=') - 1), '[0-9]{1,9}')
            THEN CAST(substring(p, 1, strpos(p, '=') - 1) AS INTEGER) END AS concept_id,
       substring(p, 1, strpos(p, '=') - 1) AS concept_text,
       substring(p, strpos(p, '=') + 1) AS value
FROM u WHERE strpos(p, '=') > 0
