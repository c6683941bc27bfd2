SELECT file_id, feed, export_no, file_name, len(lines) AS n_lines FROM ${file_lines}
