WITH snapshots AS (
    SELECT * FROM ${numbered_snapshots} WHERE source_table = 'Results'
), counted AS (
    SELECT feed, snapshot_no, record, count(*) AS n
    FROM ${source_records}
    JOIN snapshots USING (feed, source_table, export_no)
    GROUP BY ALL
), compared AS (
    SELECT feed, snapshot_no, record, coalesce(earlier.n, 0) AS old_count,
           coalesce(counted.n, 0) AS new_count
    FROM counted
    FULL JOIN (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM counted) AS earlier
        USING (feed, snapshot_no, record)
)
SELECT feed, export_no, record[1] AS competition_id, record[2] AS event_id, record[3] AS person_id,
       record[4] AS person_country_id, old_count, new_count
FROM compared
JOIN snapshots USING (feed, snapshot_no)
WHERE old_count != new_count
