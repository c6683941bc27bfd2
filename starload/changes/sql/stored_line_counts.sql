SELECT feed, source_table, last(n_lines ORDER BY recorded_at, entry_id) AS stored_lines
FROM load_history
GROUP BY ALL
