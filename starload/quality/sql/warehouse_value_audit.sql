SELECT table_name, column_name, 'too_long' AS problem, cell AS bad_value, count(*) AS n_rows
FROM ${warehouse_cells}
JOIN ${warehouse_columns} USING (table_name, column_name)
WHERE length(cell) > declared_length
GROUP BY ALL
UNION ALL
SELECT DISTINCT 'Time', 'Id', 'not_a_date', date_key, 1
FROM ${start_date_keys}
WHERE date_key IS NOT NULL AND start_date IS NULL
