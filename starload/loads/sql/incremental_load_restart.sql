-- `since` is the first export that holds a dimension row. An Id is stored by the first batch that
-- holds it, unless that batch is rejected. Then the repeated Id is never stored, so every later
-- batch of the table is rejected as well.
WITH batches AS (
    SELECT export_no FROM results UNION SELECT export_no FROM competitions
), built AS (
    SELECT 'Competitions' AS table_name, complete.competition_id AS Id, export_no AS since
    FROM ${complete_competitions} AS complete
    JOIN competitions USING (row_id)
    UNION ALL
    SELECT DISTINCT 'Time', date_key, export_no
    FROM ${keyed_competitions}
    WHERE date_key IS NOT NULL
    UNION ALL
    SELECT 'Localization', Id, export_no FROM ${localization_merge}
    UNION ALL
    SELECT 'Puzzle', Id, (SELECT min(export_no) FROM batches) FROM ${dim_puzzle}
    UNION ALL
    SELECT 'Nationality', Id, (SELECT min(export_no) FROM batches) FROM ${dim_nationality}
), offered AS (
    SELECT table_name, since AS export_no, count(*) AS n, count(*) > count(DISTINCT Id) AS repeats
    FROM (SELECT * FROM built QUALIFY since = min(since) OVER (PARTITION BY table_name, Id))
    GROUP BY ALL
    UNION ALL
    SELECT 'Attendance', export_no, count(*), false FROM ${incremental_load} GROUP BY export_no
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY table_name ORDER BY export_no) AS is_rejected
    FROM (
        SELECT export_no,
               unnest((SELECT list(DISTINCT table_name) FROM ${warehouse_columns})) AS table_name
        FROM batches
    )
    LEFT JOIN offered USING (export_no, table_name)
)
SELECT export_no, table_name, if(is_rejected, 'rejected', 'loaded') AS status,
       if(is_rejected, 0, coalesce(n, 0)) AS rows_added
FROM judged
