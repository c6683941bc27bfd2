SELECT *
FROM (SELECT * EXCLUDE (export_no, information) FROM competitions)
WHERE COLUMNS(*) IS NOT NULL
