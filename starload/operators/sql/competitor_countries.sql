SELECT persons.row_id, person_id, country_id, country_name, continent_id
FROM persons
LEFT JOIN countries USING (country_id)
