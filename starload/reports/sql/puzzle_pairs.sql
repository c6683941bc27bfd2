WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS n
    FROM (
        SELECT DISTINCT competition_id, person_id, event_id
        FROM results
        WHERE competition_id IS NOT NULL AND person_id IS NOT NULL AND event_id IS NOT NULL
    )
)
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (competition_id, person_id)) FROM entries) / (a.n * b.n)
           AS lift
FROM entries AS a
JOIN entries AS b USING (competition_id, person_id)
WHERE a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.n, b.n
