WITH wanted AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('results', ['competition_id', 'event_id', 'person_id', 'person_country_id']),
        ('competitions', ['competition_id', 'competition_name', 'city_name', 'country_id',
                          'start_year', 'start_month', 'start_day']),
        ('persons', ['person_id', 'subid', 'country_id', 'gender']),
        ('countries', ['country_id', 'continent_id', 'country_name']),
        ('continents', ['continent_id', 'continent_name']),
        ('puzzle_events', ['event_id', 'event_name'])
    ) AS manifest (table_name, names)
), contents AS (
    SELECT 'results' AS table_name, to_json(results) AS content FROM results
    UNION ALL SELECT 'competitions', to_json(competitions) FROM competitions
    UNION ALL SELECT 'persons', to_json(persons) FROM persons
    UNION ALL SELECT 'countries', to_json(countries) FROM countries
    UNION ALL SELECT 'continents', to_json(continents) FROM continents
    UNION ALL SELECT 'puzzle_events', to_json(puzzle_events) FROM puzzle_events
), frequencies AS (
    SELECT table_name, column_name, content ->> column_name AS cell, count(content) AS n
    FROM wanted
    LEFT JOIN contents USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
       CAST(sum(n) AS BIGINT) AS n_rows,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS n_null,
       count(cell) AS n_distinct,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       any_value(cell ORDER BY n DESC, cell) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
