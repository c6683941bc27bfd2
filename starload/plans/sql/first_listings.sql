SELECT *
FROM ${keyed_competitions}
JOIN (SELECT row_id, start_date FROM ${start_date_keys}) USING (row_id)
WHERE competition_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY competition_id)
