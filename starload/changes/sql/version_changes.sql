WITH offered AS (
    SELECT feed, last(url ORDER BY landed_at, archive_id) AS url FROM export_archives GROUP BY feed
), loaded AS (
    SELECT feed, last(used_version ORDER BY recorded_at, entry_id) AS stored_version
    FROM load_history
    GROUP BY feed
)
SELECT feed, split_part(split_part(url, '/', -1), '.', 1) AS offered_version, stored_version,
       stored_version IS NULL OR stored_version != offered_version AS changed
FROM offered
LEFT JOIN loaded USING (feed)
