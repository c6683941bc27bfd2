WITH paired AS (
    SELECT *, lag(export_no) OVER versions AS previous_export_no,
           lag(lines) OVER versions AS earlier
    FROM ${file_lines}
    WHERE ends_with(file_name, '.tsv')
    WINDOW versions AS (PARTITION BY feed, file_name ORDER BY export_no)
), compared AS (
    SELECT feed, export_no, file_name, previous_export_no,
           len(earlier) AS old_lines,
           len(lines) AS new_lines,
           list_position(
               list_transform(list_zip(earlier, lines), lambda pair: pair[1] = pair[2]), false
           ) AS first_difference
    FROM paired
    WHERE previous_export_no IS NOT NULL
)
SELECT * REPLACE (CAST(first_difference AS BIGINT) AS first_difference),
       CASE WHEN new_lines < old_lines THEN 'shrunk'
            WHEN first_difference IS NOT NULL THEN 'rewritten'
            WHEN new_lines = old_lines THEN 'unchanged'
            ELSE 'appended' END AS status
FROM compared
