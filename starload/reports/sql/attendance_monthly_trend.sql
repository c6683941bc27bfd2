WITH active AS (
    SELECT event_id, make_date(start_year, start_month, 1) AS month_start, count(*) AS n
    FROM ${counted_results}
    WHERE start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12
    GROUP BY ALL
), calendar AS (
    SELECT event_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
               AS month_start
    FROM active
    GROUP BY event_id
)
SELECT event_id AS Puzzle_id,
       CAST(year(month_start) AS INTEGER) AS date_year,
       CAST(month(month_start) AS INTEGER) AS date_month,
       coalesce(n, 0) AS participants,
       CAST(sum(coalesce(n, 0)) OVER (in_time ROWS 11 PRECEDING) AS BIGINT) AS trailing_12,
       CAST(sum(n) OVER in_time AS BIGINT) AS running_total
FROM calendar
LEFT JOIN active USING (event_id, month_start)
WINDOW in_time AS (PARTITION BY event_id ORDER BY month_start)
