WITH readable AS (
    SELECT feed, export_no
    FROM ${numbered_snapshots}
    WHERE source_table IN ('Results', 'Competitions')
    GROUP BY ALL
    HAVING count(*) = 2
), contents AS (
    SELECT feed, export_no,
           coalesce(list(record ORDER BY ordinal) FILTER (source_table = 'Results'), []) AS r,
           coalesce(list(record ORDER BY ordinal) FILTER (source_table = 'Competitions'), []) AS c
    FROM readable
    LEFT JOIN ${source_records} USING (feed, export_no)
    GROUP BY feed, export_no
), actions AS (
    SELECT feed, export_no,
           CASE WHEN old_r IS NULL THEN 'initial'
                WHEN r = old_r AND c = old_c THEN 'unchanged'
                WHEN r[:len(old_r)] = old_r AND c[:len(old_c)] = old_c THEN 'append'
                ELSE 'rebuild' END AS action
    FROM (
        SELECT *, lag(r) OVER exports AS old_r, lag(c) OVER exports AS old_c
        FROM contents
        WINDOW exports AS (PARTITION BY feed ORDER BY export_no)
    )
), sizes AS (
    SELECT feed, export_no AS in_force, count(*) AS n_pairs,
           count(DISTINCT (competition_id, place_key, event_id, person_country_id, date_key))
               AS n_facts
    FROM ${result_records}
    JOIN ${feed_hosts} USING (feed, export_no, competition_id)
    WHERE event_id IS NOT NULL AND person_country_id IS NOT NULL
    GROUP BY ALL
)
SELECT feed, export_no, coalesce(action, 'skipped') AS action, coalesce(n_facts, 0) AS fact_rows,
       coalesce(n_pairs, 0) AS participants
FROM (
    SELECT *,
           max(export_no) FILTER (action IS NOT NULL) OVER (PARTITION BY feed ORDER BY export_no)
               AS in_force
    FROM (SELECT DISTINCT feed, export_no FROM export_files)
    LEFT JOIN actions USING (feed, export_no)
)
LEFT JOIN sizes USING (feed, in_force)
