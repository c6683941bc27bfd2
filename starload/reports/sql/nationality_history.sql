WITH dated AS (
    SELECT person_id, person_country_id, start_date, results.row_id,
           person_country_id IS DISTINCT FROM lag(person_country_id) OVER (
               PARTITION BY person_id ORDER BY start_date, results.row_id
           ) AS changed
    FROM results
    JOIN ${first_listings} USING (competition_id)
    WHERE person_id IS NOT NULL AND person_country_id IS NOT NULL AND start_date IS NOT NULL
), numbered AS (
    SELECT *,
           sum(changed::INTEGER) OVER (PARTITION BY person_id ORDER BY start_date, row_id) AS n
    FROM dated
)
SELECT person_id, CAST(n AS INTEGER) AS spell_no, person_country_id AS country_id,
       min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS n_results
FROM numbered
GROUP BY ALL
