SELECT feed, competition_id AS Competition_id, place_key AS Localization_id, event_id AS Puzzle_id,
       person_country_id AS Nationality_id, date_key AS Time_id, count(*) AS Number_of_participants
FROM ${offset_scan}
JOIN (SELECT feed, max(export_no) AS export_no FROM export_files GROUP BY feed) USING (feed)
JOIN ${feed_hosts} USING (feed, export_no, competition_id)
WHERE event_id IS NOT NULL AND person_country_id IS NOT NULL
GROUP BY ALL
