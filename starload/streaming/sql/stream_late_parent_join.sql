SELECT results.row_id, parents.row_id AS competition_row_id, competition_id, event_id,
       person_country_id, place_key AS Localization_id, date_key AS Time_id
FROM results
JOIN ${keyed_competitions} AS parents USING (competition_id)
