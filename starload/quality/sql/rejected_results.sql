SELECT row_id, export_no, competition_id,
       CASE WHEN competition_id IS NULL THEN 'no_competition_id'
            WHEN NOT EXISTS (FROM competitions WHERE competition_id = results.competition_id)
                THEN 'unknown_competition'
            WHEN event_id IS NULL THEN 'no_puzzle'
            WHEN person_country_id IS NULL THEN 'no_nationality'
            WHEN NOT EXISTS (
                FROM competitions
                WHERE competition_id = results.competition_id
                  AND city_name || country_id IS NOT NULL
            ) THEN 'no_place'
            ELSE 'no_date' END AS reason
FROM results
ANTI JOIN ${counted_results} USING (row_id)
