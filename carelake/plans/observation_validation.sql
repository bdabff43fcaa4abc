-- observations whose value does not fit their concept's datatype
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
j AS (SELECT d.*, c.datatype FROM d LEFT JOIN concepts c ON c.concept_id = d.concept_id),
p AS (
  SELECT obs_id, concept_id, datatype,
         CASE WHEN datatype IS NULL THEN 'unknown_concept'
              WHEN (datatype = 'Coded' AND value_coded IS NULL) OR (datatype = 'Numeric' AND value_numeric IS NULL)
                OR (datatype = 'Date' AND value_datetime IS NULL) OR (datatype = 'Text' AND value_text IS NULL)
              THEN 'missing_value'
              WHEN CAST(value_coded IS NOT NULL AS INTEGER) + CAST(value_numeric IS NOT NULL AS INTEGER)
                 + CAST(value_datetime IS NOT NULL AS INTEGER) + CAST(value_text IS NOT NULL AS INTEGER)
                 > CASE WHEN datatype = 'N/A' THEN 0 ELSE 1 END
              THEN 'extra_value'
         END AS problem
  FROM j
)
SELECT obs_id, concept_id, datatype, problem FROM p WHERE problem IS NOT NULL
