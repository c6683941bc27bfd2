SELECT file_id, feed, export_no, export_files.file_name
FROM export_files
JOIN ${path_parts} ON source = 'file' AND source_id = file_id
WHERE extension != '.tsv'
   OR regexp_matches(stem, '(Competitions|Events|Countries|Continents|Results|Persons)$')
