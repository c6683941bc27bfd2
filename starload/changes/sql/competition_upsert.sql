WITH compared AS (
    SELECT *, lag(attributes) OVER (PARTITION BY feed, competition_id ORDER BY export_no) AS earlier
    FROM ${competition_listings}
)
SELECT feed, competition_id, unnest(last(attributes ORDER BY export_no)),
       min(export_no) AS first_export_no,
       max(export_no) AS last_export_no,
       CAST(count(*) FILTER (attributes IS DISTINCT FROM earlier) - 1 AS INTEGER) AS n_updates
FROM compared
GROUP BY feed, competition_id
