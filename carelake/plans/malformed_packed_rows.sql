-- packed rows whose string breaks the token format
SELECT encounter_id, person_id, encounter_type, location_id, encounter_datetime, date_created, obs
FROM flat_obs
WHERE obs IS NOT NULL AND NOT (
  starts_with(obs, '!!') AND ends_with(obs, '!!') AND length(obs) >= 5
  AND list_bool_and(list_transform(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!'), lambda p: regexp_matches(p, '^[0-9]+=')))
)
