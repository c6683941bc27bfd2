SELECT row_id, person_id, country_id, lookup_value AS demonym
FROM persons
LEFT JOIN ${demonyms} ON lookup_key = country_id
