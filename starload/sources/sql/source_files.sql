-- Six rows per export: each source table's file, if any, and the wanted headers that it lacks.
SELECT feed, export_no, source_table, file_id, wanted, fields AS header,
       list_sort(list_filter(wanted, lambda name: list_position(fields, name) IS NULL)) AS missing
FROM (
    SELECT feed, export_no,
           unnest((SELECT list(manifest) FROM ${source_tables} AS manifest), max_depth := 2)
    FROM (SELECT DISTINCT feed, export_no FROM export_files)
)
LEFT JOIN export_files USING (feed, export_no, file_name)
LEFT JOIN (SELECT * FROM ${split_lines} WHERE ordinal = 0) USING (file_id)
