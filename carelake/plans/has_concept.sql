-- has the question 1915 been recorded at all (substring test)
SELECT encounter_id, date_created, contains(obs, '!!1915=') AS has_concept
FROM flat_obs
