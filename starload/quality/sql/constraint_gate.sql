WITH RECURSIVE records AS ${competition_records},
files AS (
    SELECT feed, export_no, snapshot_no,
           lag(count(ordinal), 1, 0) OVER (PARTITION BY feed ORDER BY snapshot_no) AS n_before
    FROM ${numbered_snapshots}
    LEFT JOIN records USING (feed, export_no)
    WHERE source_table = 'Competitions'
    GROUP BY feed, export_no, snapshot_no
), batches AS MATERIALIZED (
    SELECT files.feed, files.export_no, snapshot_no, count(ordinal) AS n_rows,
           count(ordinal)
               - count(competition_id || city_name || start_year || start_month || start_day)
               AS null_rows,
           list_filter(list(competition_id), lambda id: id IS NOT NULL) AS ids
    FROM files
    LEFT JOIN records
        ON records.feed = files.feed AND records.export_no = files.export_no AND ordinal > n_before
    GROUP BY files.feed, files.export_no, snapshot_no
), replay AS (
    SELECT DISTINCT feed, 0::BIGINT AS snapshot_no, []::VARCHAR[] AS stored_ids FROM batches
    UNION ALL
    SELECT batches.feed, batches.snapshot_no,
           if(null_rows = 0 AND list_unique(ids) = len(ids) AND NOT list_has_any(ids, stored_ids),
              stored_ids || ids, stored_ids)
    FROM replay
    JOIN batches ON batches.feed = replay.feed AND batches.snapshot_no = replay.snapshot_no + 1
)
SELECT batches.feed, export_no, n_rows, null_rows,
       len(list_filter(ids, lambda id: len(list_filter(ids, lambda other: other = id)) > 1))
           AS repeated_key_rows,
       len(list_filter(ids, lambda id: list_contains(stored_ids, id))) AS stored_key_rows,
       null_rows + repeated_key_rows + stored_key_rows = 0 AS accepted
FROM batches
JOIN replay ON batches.feed = replay.feed AND batches.snapshot_no = replay.snapshot_no + 1
