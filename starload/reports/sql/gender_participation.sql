SELECT start_year AS date_year, event_id, gender, count(*) AS n_results,
       count(DISTINCT person_id) AS n_persons,
       n_persons / sum(n_persons) OVER (PARTITION BY start_year, event_id) AS person_share
FROM results
JOIN ${first_listings} USING (competition_id)
LEFT JOIN (
    SELECT person_id, first(gender ORDER BY subid NULLS LAST, row_id) AS gender
    FROM persons
    GROUP BY person_id
) USING (person_id)
WHERE person_id IS NOT NULL AND event_id IS NOT NULL AND start_year IS NOT NULL
GROUP BY start_year, event_id, gender
