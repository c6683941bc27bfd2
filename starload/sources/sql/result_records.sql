SELECT feed, export_no, line_no,
       record[1] AS competition_id,
       record[2] AS event_id,
       record[3] AS person_id,
       record[4] AS person_country_id
FROM ${source_records}
WHERE source_table = 'Results'
