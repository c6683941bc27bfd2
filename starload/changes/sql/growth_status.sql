WITH newest AS (
    SELECT feed, source_table, export_no, file_id
    FROM ${source_files}
    QUALIFY export_no = max(export_no) OVER (PARTITION BY feed)
), counted AS (
    SELECT feed, source_table, export_no, n_lines, coalesce(stored_lines, 0) AS stored_lines
    FROM newest
    LEFT JOIN (SELECT file_id, n_lines FROM ${file_line_count}) USING (file_id)
    LEFT JOIN ${stored_line_counts} USING (feed, source_table)
)
SELECT *, n_lines - stored_lines AS difference,
       CASE sign(difference)
           WHEN 1 THEN 'grown' WHEN 0 THEN 'unchanged' WHEN -1 THEN 'shrunk' ELSE 'absent'
       END AS status
FROM counted
