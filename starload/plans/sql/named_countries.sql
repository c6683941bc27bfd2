SELECT country_id, country_name, continent_name, ${continent_adjective} AS adjective,
       [countries.row_id, continents.row_id] AS country_order
FROM countries
JOIN continents USING (continent_id)
WHERE country_name IS NOT NULL AND continent_name IS NOT NULL
