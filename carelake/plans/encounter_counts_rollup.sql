-- yearly encounter counts with subtotals and a grand total
SELECT CAST(grouping(year) + grouping(location_id) + grouping(encounter_type) AS INTEGER) AS level,
       year, location_id, encounter_type, count(*) AS n_encounters
FROM (SELECT CAST(year(encounter_datetime) AS INTEGER) AS year, location_id, encounter_type FROM encounters)
GROUP BY ROLLUP (year, location_id, encounter_type)
