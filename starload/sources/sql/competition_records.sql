SELECT feed, export_no, file_id, ordinal,
       record[1] AS competition_id,
       record[2] AS competition_name,
       record[3] AS city_name,
       record[4] AS country_id,
       CAST(record[5] AS INTEGER) AS start_year,
       CAST(record[6] AS INTEGER) AS start_month,
       CAST(record[7] AS INTEGER) AS start_day
FROM ${source_records}
WHERE source_table = 'Competitions'
