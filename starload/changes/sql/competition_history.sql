WITH snapshots AS (
    SELECT * FROM ${numbered_snapshots} WHERE source_table = 'Competitions'
), islands AS (
    SELECT *,
           snapshot_no - row_number() OVER (
               PARTITION BY feed, competition_id, attributes ORDER BY snapshot_no
           ) AS island
    FROM ${competition_listings}
    JOIN snapshots USING (feed, export_no)
), runs AS (
    SELECT feed, competition_id, attributes, min(export_no) AS valid_from,
           max(snapshot_no) + 1 AS snapshot_no
    FROM islands
    GROUP BY feed, competition_id, attributes, island
)
SELECT feed, competition_id, valid_from, export_no AS valid_to, attributes.*
FROM runs
LEFT JOIN snapshots USING (feed, snapshot_no)
