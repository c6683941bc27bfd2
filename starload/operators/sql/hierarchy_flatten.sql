SELECT competitions.row_id, competition_id, city_name, country_id, country_name, continent_id,
       continent_name
FROM competitions
LEFT JOIN countries USING (country_id)
LEFT JOIN continents USING (continent_id)
