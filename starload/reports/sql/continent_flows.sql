WITH continent_of AS (
    SELECT country_id, continent_name
    FROM (FROM countries QUALIFY row_id = min(row_id) OVER (PARTITION BY country_id))
    JOIN (FROM continents QUALIFY row_id = min(row_id) OVER (PARTITION BY continent_id))
        USING (continent_id)
), flows AS (
    SELECT start_year AS date_year, origin.continent_name AS from_continent,
           host.continent_name AS to_continent, count(*) AS participants
    FROM ${counted_results} AS counted
    LEFT JOIN continent_of AS origin ON origin.country_id = person_country_id
    LEFT JOIN continent_of AS host ON host.country_id = counted.country_id
    GROUP BY ALL
)
SELECT *, participants / sum(participants) OVER (PARTITION BY date_year, from_continent) AS share
FROM flows
