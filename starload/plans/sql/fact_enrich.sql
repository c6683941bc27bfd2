SELECT results.row_id, competition_id, event_id, person_id, person_country_id,
       competitions.row_id AS competition_row_id, competition_name, city_name, country_id,
       start_year, start_month, start_day
FROM results
LEFT JOIN competitions USING (competition_id)
