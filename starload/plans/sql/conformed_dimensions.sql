SELECT 'Localization' AS table_name, place_key AS Id, City AS label, Country AS country,
       Continent AS continent
FROM ${located_competitions}
QUALIFY file_order = min(file_order) OVER (PARTITION BY place_key)
UNION ALL
SELECT 'Nationality', country_id, lookup_value, country_name, adjective
FROM ${named_countries}
LEFT JOIN ${demonyms} ON lookup_key = country_id
WHERE country_id IS NOT NULL
QUALIFY country_order = min(country_order) OVER (PARTITION BY country_id)
