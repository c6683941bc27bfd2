SELECT * EXCLUDE (place, text),
       ${slug_of_text} AS place_key,
       start_day || '_' || start_month || '_' || start_year AS date_key
FROM (
    SELECT *, ${lower_case_of_place} AS text
    FROM (SELECT *, city_name || '_' || country_id AS place FROM competitions)
)
