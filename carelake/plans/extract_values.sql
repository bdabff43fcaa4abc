-- every value of question 1915, in string order
SELECT encounter_id, date_created,
       CASE WHEN obs IS NULL THEN NULL
            WHEN starts_with(obs, '!!') AND ends_with(obs, '!!') THEN list_transform(
            list_filter(string_split(substring(obs, 3, length(obs) - 4), '!! ## !!'),
                        lambda p: strpos(p, '=') > 0 AND substring(p, 1, strpos(p, '=') - 1) = '1915'),
            lambda p: substring(p, strpos(p, '=') + 1))
            ELSE CAST([] AS VARCHAR[])
       END AS vals
FROM flat_obs
