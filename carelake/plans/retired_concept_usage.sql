-- use of retired concepts as questions and answers
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
q AS (SELECT concept_id, count(*) AS n FROM d GROUP BY concept_id),
a AS (SELECT value_coded AS concept_id, count(*) AS n FROM d WHERE value_coded IS NOT NULL GROUP BY value_coded)
SELECT c.concept_id, COALESCE(q.n, 0) AS n_as_question, COALESCE(a.n, 0) AS n_as_answer
FROM concepts c LEFT JOIN q ON q.concept_id = c.concept_id LEFT JOIN a ON a.concept_id = c.concept_id
WHERE c.retired
