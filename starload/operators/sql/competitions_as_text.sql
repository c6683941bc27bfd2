SELECT CAST(COLUMNS(* EXCLUDE (export_no, information)) AS VARCHAR) FROM competitions
