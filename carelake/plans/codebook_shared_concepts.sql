-- pairs of report columns that read the same question
WITH cols AS (SELECT DISTINCT column_pos, report_column, concept_id FROM codebook)
SELECT a.concept_id, a.report_column AS column_a, b.report_column AS column_b,
       CAST((SELECT count(DISTINCT x.answer_id)
             FROM codebook x JOIN codebook y ON x.answer_id = y.answer_id
             WHERE x.column_pos = a.column_pos AND y.column_pos = b.column_pos) AS INTEGER) AS shared_answers
FROM cols a JOIN cols b ON a.concept_id = b.concept_id AND a.column_pos < b.column_pos
