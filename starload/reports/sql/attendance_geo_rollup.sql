SELECT CAST(3 - grouping(continent) - grouping(country) - grouping(label) AS INTEGER) AS depth,
       continent, country, label AS city, count(*) AS participants,
       count(DISTINCT competition_id) AS n_competitions
FROM ${counted_results}
LEFT JOIN ${conformed_dimensions} ON table_name = 'Localization' AND Id = place_key
GROUP BY ROLLUP (continent, country, label)
HAVING count(*) > 0
