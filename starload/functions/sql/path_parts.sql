WITH named AS (
    SELECT 'archive' AS source, archive_id AS source_id, split_part(url, '/', -1) AS file_name
    FROM export_archives
    UNION ALL
    SELECT 'file', file_id, split_part(file_name, '/', -1) FROM export_files
), extended AS (
    SELECT *,
           if(contains(ltrim(file_name, '.'), '.'), '.' || split_part(file_name, '.', -1), '')
               AS tail
    FROM named
)
SELECT source, source_id, file_name,
       left(file_name, length(file_name) - length(tail)) AS stem,
       tail AS extension,
       split_part(file_name, '.', 1) AS version
FROM extended
