SELECT * EXCLUDE (feed, export_no) FROM ${competition_records}
