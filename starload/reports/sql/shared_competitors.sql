WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY competition_id) AS field_size
    FROM (
        SELECT DISTINCT competition_id, person_id
        FROM results
        WHERE competition_id IS NOT NULL AND person_id IS NOT NULL
    )
)
SELECT a.competition_id, b.competition_id AS other_id, count(*) AS n_shared,
       count(*) / (a.field_size + b.field_size - count(*)) AS similarity
FROM visits AS a
JOIN visits AS b USING (person_id)
WHERE a.competition_id != b.competition_id
GROUP BY a.competition_id, b.competition_id, a.field_size, b.field_size
