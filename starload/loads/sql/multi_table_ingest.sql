WITH counted AS (
    SELECT file_id, count(*) AS n_all, count(*) FILTER (list_count(record) = len(record)) AS n_whole
    FROM ${source_records}
    GROUP BY file_id
)
SELECT feed, export_no, source_table,
       CASE WHEN file_id IS NULL THEN 'no_file' WHEN len(missing) > 0 THEN 'no_column' ELSE 'ok' END
           AS status,
       CASE WHEN status = 'no_column' THEN array_to_string(missing, ',') END AS missing_columns,
       CASE WHEN status = 'ok' THEN coalesce(n_all, 0) END AS n_records,
       CASE WHEN status = 'ok' THEN coalesce(n_whole, 0) END AS n_complete
FROM ${source_files}
LEFT JOIN counted USING (file_id)
