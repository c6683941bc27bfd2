-- Every pair of a result and a competition row that has all keys except, perhaps, a nationality.
SELECT results.*, host.row_id AS competition_row_id, host.export_no AS listed_in,
       place_key, date_key, country_id, start_year, start_month
FROM results
JOIN ${keyed_competitions} AS host USING (competition_id)
WHERE place_key IS NOT NULL AND date_key IS NOT NULL AND event_id IS NOT NULL
