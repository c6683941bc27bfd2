SELECT persons.row_id, continent_name, ${continent_adjective} AS label
FROM persons
LEFT JOIN countries USING (country_id)
LEFT JOIN continents USING (continent_id)
