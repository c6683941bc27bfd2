SELECT export_no, count(*) AS n_results,
       count(*) FILTER (on_time IS NULL) AS n_rejected,
       count(*) FILTER (on_time) AS n_on_time,
       count(*) FILTER (NOT on_time) AS n_waited,
       CAST(coalesce(sum(n_partners), 0) AS BIGINT) AS participants
FROM results
LEFT JOIN (
    SELECT row_id, bool_or(listed_in <= export_no) AS on_time, count(*) AS n_partners
    FROM ${counted_results}
    GROUP BY row_id
) USING (row_id)
GROUP BY export_no
