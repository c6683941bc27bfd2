SELECT file_id, feed, export_no, file_name, if(pieces[-1] = '', pieces[:-2], pieces) AS lines
FROM (SELECT *, regexp_split_to_array(body, '\r\n|\n|\r') AS pieces FROM export_files)
