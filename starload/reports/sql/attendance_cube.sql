SELECT start_year AS date_year, event_id AS Puzzle_id, person_country_id AS Nationality_id,
       count(*) AS participants, count(DISTINCT competition_id) AS n_competitions,
       count(DISTINCT place_key) AS n_places
FROM ${counted_results}
GROUP BY CUBE (start_year, event_id, person_country_id)
HAVING count(*) > 0
