SELECT feed, source_table, stored_lines AS previous_lines,
       greatest(stored_lines, offered_lines) AS n_lines,
       CASE WHEN stored_lines IS NULL THEN 'inserted'
            WHEN offered_lines > stored_lines THEN 'advanced'
            ELSE 'kept' END AS action
FROM ${stored_line_counts}
FULL JOIN (
    SELECT feed, source_table, n_lines AS offered_lines
    FROM ${growth_status}
    WHERE status != 'absent'
) USING (feed, source_table)
