-- has the question 1834 been answered 1068 (substring test)
SELECT encounter_id, date_created, contains(obs, '!!1834=1068!!') AS has_answer
FROM flat_obs
