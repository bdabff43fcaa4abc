-- per coded column: agreement of the packed extract with the observation table
WITH latest AS (SELECT DISTINCT ON (encounter_id) * FROM flat_obs ORDER BY encounter_id, date_created DESC),
a_enc AS (SELECT encounter_id, obs FROM latest WHERE encounter_type IN (38, 39)),
b_enc AS (SELECT encounter_id FROM encounters WHERE encounter_type IN (38, 39)
          AND encounter_id IN (SELECT encounter_id FROM obs WHERE encounter_id IS NOT NULL)),
cmp AS (SELECT a.encounter_id, a.obs FROM a_enc a JOIN b_enc b USING (encounter_id)),
cols AS (SELECT DISTINCT column_pos, report_column FROM codebook WHERE value_kind = 'coded'),
ac AS (SELECT f.encounter_id, r.column_pos, min(r.code) AS code FROM cmp f
       JOIN codebook r ON r.value_kind = 'coded' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!') GROUP BY 1, 2),
bc AS (SELECT o.encounter_id, r.column_pos, min(r.code) AS code FROM obs o
       JOIN codebook r ON r.value_kind = 'coded' AND r.concept_id = o.concept_id AND r.answer_id = o.value_coded
       WHERE o.encounter_id IN (SELECT encounter_id FROM cmp) GROUP BY 1, 2)
SELECT k.report_column, count(*) AS n_compared,
       sum(CASE WHEN ac.code IS NOT DISTINCT FROM bc.code THEN 1 ELSE 0 END) AS n_equal,
       sum(CASE WHEN ac.code IS NOT DISTINCT FROM bc.code THEN 0 ELSE 1 END) AS n_differ
FROM cmp c CROSS JOIN cols k
LEFT JOIN ac ON ac.encounter_id = c.encounter_id AND ac.column_pos = k.column_pos
LEFT JOIN bc ON bc.encounter_id = c.encounter_id AND bc.column_pos = k.column_pos
GROUP BY k.report_column
