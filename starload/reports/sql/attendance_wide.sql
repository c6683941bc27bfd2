WITH puzzles AS (
    SELECT event_id AS Puzzle_id, any_value(event_name ORDER BY row_id) AS puzzle_name
    FROM puzzle_events
    GROUP BY ALL
), peoples AS (
    SELECT country_name AS Nationality_id, lookup_value AS demonym,
           first(adjective ORDER BY country_order) AS nationality_continent
    FROM ${named_countries}
    LEFT JOIN ${demonyms} ON lookup_key = country_name
    GROUP BY ALL
)
SELECT facts.*, competition_name, puzzle_name, City AS city, Country AS country,
       Continent AS continent, demonym, nationality_continent, Date_year AS date_year,
       Date_month AS date_month
FROM ${fact_attendance} AS facts
LEFT JOIN ${competition_names} USING (Competition_id)
LEFT JOIN puzzles USING (Puzzle_id)
LEFT JOIN ${dim_localization} AS places ON places.Id = Localization_id
LEFT JOIN peoples USING (Nationality_id)
LEFT JOIN ${dim_time} AS dates ON dates.Id = Time_id
