-- coded answers that differ between an encounter's first and latest version
WITH multi AS (SELECT encounter_id FROM flat_obs GROUP BY encounter_id HAVING count(DISTINCT date_created) >= 2),
fv AS (SELECT DISTINCT ON (encounter_id) encounter_id, obs FROM flat_obs
       WHERE encounter_id IN (SELECT encounter_id FROM multi) ORDER BY encounter_id, date_created ASC),
lv AS (SELECT DISTINCT ON (encounter_id) encounter_id, obs FROM flat_obs
       WHERE encounter_id IN (SELECT encounter_id FROM multi) ORDER BY encounter_id, date_created DESC),
cols AS (SELECT DISTINCT column_pos, report_column FROM codebook WHERE value_kind = 'coded'),
fc AS (SELECT f.encounter_id, r.column_pos, min(r.code) AS code FROM fv f
       JOIN codebook r ON r.value_kind = 'coded' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!') GROUP BY 1, 2),
lc AS (SELECT f.encounter_id, r.column_pos, min(r.code) AS code FROM lv f
       JOIN codebook r ON r.value_kind = 'coded' AND contains(f.obs, '!!' || CAST(r.concept_id AS VARCHAR) || '=' || CAST(r.answer_id AS VARCHAR) || '!!') GROUP BY 1, 2)
SELECT m.encounter_id, k.report_column, fc.code AS first_code, lc.code AS last_code
FROM multi m CROSS JOIN cols k
LEFT JOIN fc ON fc.encounter_id = m.encounter_id AND fc.column_pos = k.column_pos
LEFT JOIN lc ON lc.encounter_id = m.encounter_id AND lc.column_pos = k.column_pos
WHERE fc.code IS DISTINCT FROM lc.code
