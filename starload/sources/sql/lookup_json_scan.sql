WITH objects AS (
    SELECT file_name, if(json_valid(body), body, 'null') AS body FROM lookup_files
)
SELECT file_name, entry.key AS lookup_key,
       last(entry.value ->> '$' ORDER BY entry.id) AS lookup_value
FROM objects, json_each(body) AS entry
WHERE json_type(body) = 'OBJECT'
GROUP BY ALL
