SELECT table_name,
       CAST(count(*) AS INTEGER) AS n_columns,
       if(table_name = 'Time', (SELECT count(*) FROM ${dim_time}), 0) AS n_rows
FROM ${warehouse_columns}
GROUP BY table_name
