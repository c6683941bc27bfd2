SELECT start_year AS date_year,
       CAST(row_number() OVER (PARTITION BY start_year ORDER BY count(*) DESC, competition_id)
            AS INTEGER) AS year_rank,
       competition_id AS Competition_id, competition_name, count(*) AS participants,
       count(DISTINCT event_id) AS n_puzzles, count(DISTINCT person_country_id) AS n_nationalities
FROM ${counted_results}
LEFT JOIN ${competition_names} USING (competition_id)
GROUP BY start_year, competition_id, competition_name
QUALIFY year_rank <= 10
