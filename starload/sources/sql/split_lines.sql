-- The fields of every line that isn't empty. A header has ordinal 0.
WITH unmarked AS (
    SELECT file_id, line_no, if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS line
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM ${file_lines}
    )
)
SELECT file_id, line_no,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS ordinal,
       list_transform(
           regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM unmarked
WHERE line != ''
