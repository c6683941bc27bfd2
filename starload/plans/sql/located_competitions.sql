SELECT ${slug_of_text} AS Id, city_name AS City, country_name AS Country,
       continent_name AS Continent, place_key, row_id, [row_id] || country_order AS file_order
FROM (
    SELECT *, city_name || '_' || country_name AS place, ${lower_case_of_place} AS text
    FROM ${keyed_competitions}
    JOIN ${named_countries} USING (country_id)
    WHERE city_name IS NOT NULL
)
