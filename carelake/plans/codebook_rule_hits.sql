-- per coded rule: cohort rows it decided
WITH cohort AS (SELECT row_number() OVER () AS rid, obs FROM flat_obs WHERE encounter_type IN (38, 39)),
rules AS (SELECT * FROM codebook WHERE value_kind = 'coded'),
hits AS (
  SELECT c.rid, r.column_pos, min(r.code) AS code
  FROM cohort c JOIN rules r ON contains(c.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!')
  GROUP BY c.rid, r.column_pos
)
SELECT r.column_pos, r.report_column, r.code, r.answer_id, count(h.rid) AS n_rows
FROM rules r LEFT JOIN hits h ON h.column_pos = r.column_pos AND h.code = r.code
GROUP BY r.column_pos, r.report_column, r.code, r.answer_id
