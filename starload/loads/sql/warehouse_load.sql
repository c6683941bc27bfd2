SELECT table_name, count(Id) AS rows_built,
       if(count(Id) = count(DISTINCT Id), 'loaded', 'rejected') AS status,
       if(count(Id) = count(DISTINCT Id), count(Id), 0) AS rows_stored,
       NULL AS participants
FROM ${warehouse_columns}
LEFT JOIN ${dimension_ids} USING (table_name)
WHERE column_name = 'Id'
GROUP BY table_name
UNION ALL
SELECT 'Attendance', count(*), 'loaded', count(*),
       CAST(coalesce(sum(Number_of_participants), 0) AS BIGINT)
FROM ${fact_attendance}
