WITH bests AS (
    SELECT person_id, event_id, kind, min(value) AS best_value
    FROM (SELECT person_id, event_id, 'single' AS kind, best AS value FROM results
          UNION ALL SELECT person_id, event_id, 'average', average FROM results)
    WHERE person_id IS NOT NULL AND event_id IS NOT NULL AND value > 0
    GROUP BY ALL
), current_records AS (
    SELECT person_id, country_id FROM persons
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY subid NULLS LAST, row_id) = 1
), first_countries AS (
    SELECT country_id, continent_id FROM countries
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY row_id) = 1
)
SELECT person_id, event_id, kind, best_value, country_id, continent_id,
       rank() OVER (PARTITION BY event_id, kind ORDER BY best_value) AS world_rank,
       CASE WHEN continent_id IS NOT NULL THEN
           rank() OVER (PARTITION BY event_id, kind, continent_id ORDER BY best_value)
       END AS continent_rank,
       CASE WHEN country_id IS NOT NULL THEN
           rank() OVER (PARTITION BY event_id, kind, country_id ORDER BY best_value)
       END AS country_rank
FROM bests LEFT JOIN current_records USING (person_id) LEFT JOIN first_countries USING (country_id)
