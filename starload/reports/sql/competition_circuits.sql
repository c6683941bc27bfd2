WITH RECURSIVE years AS (
    SELECT competition_id, start_year AS date_year
    FROM ${first_listings}
    WHERE start_year IS NOT NULL
), links AS MATERIALIZED (
    SELECT competition_id, other_id
    FROM ${shared_competitors}
    JOIN years USING (competition_id)
    JOIN (SELECT competition_id AS other_id, date_year FROM years) USING (other_id, date_year)
    WHERE n_shared >= 3
), reached AS (
    SELECT competition_id, date_year, competition_id AS reached_id FROM years
    UNION
    SELECT reached.competition_id, date_year, other_id
    FROM reached
    JOIN links ON links.competition_id = reached_id
)
SELECT competition_id, date_year, min(reached_id) AS circuit_id, count(*) AS circuit_size
FROM reached
GROUP BY ALL
