-- per report column: cohort rows and filled rows
WITH cohort AS (SELECT row_number() OVER () AS rid, obs FROM flat_obs WHERE encounter_type IN (38, 39)),
cols AS (SELECT DISTINCT column_pos, report_column, concept_id, value_kind FROM codebook),
coded_fill AS (
  SELECT r.column_pos, count(DISTINCT c.rid) AS n_filled
  FROM cohort c JOIN codebook r ON r.value_kind = 'coded' AND contains(c.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')
  GROUP BY r.column_pos
),
tok AS (SELECT rid, unnest(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!')) AS p FROM cohort WHERE starts_with(obs, '!!') AND ends_with(obs, '!!')),
value_fill AS (
  SELECT k.column_pos, count(DISTINCT t.rid) AS n_filled
  FROM tok t JOIN cols k ON k.value_kind <> 'coded' AND starts_with(t.p, CAST(k.concept_id AS VARCHAR) || '=')
  GROUP BY k.column_pos
)
SELECT k.column_pos, k.report_column, k.value_kind, (SELECT count(*) FROM cohort) AS n_rows,
       COALESCE(CASE WHEN k.value_kind = 'coded' THEN cf.n_filled ELSE vf.n_filled END, 0) AS n_filled
FROM cols k
LEFT JOIN coded_fill cf ON cf.column_pos = k.column_pos
LEFT JOIN value_fill vf ON vf.column_pos = k.column_pos
