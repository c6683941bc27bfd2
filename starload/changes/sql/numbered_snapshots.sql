SELECT feed, source_table, export_no,
       row_number() OVER (PARTITION BY feed, source_table ORDER BY export_no) AS snapshot_no
FROM ${source_files}
WHERE len(missing) = 0
