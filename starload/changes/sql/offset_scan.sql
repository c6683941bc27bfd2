SELECT feed, line_no, competition_id, event_id, person_id, person_country_id
FROM ${result_records}
JOIN ${growth_status} USING (feed, export_no)
WHERE source_table = 'Results' AND line_no > stored_lines
