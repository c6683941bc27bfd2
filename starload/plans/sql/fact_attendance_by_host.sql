SELECT competition_id AS Competition_id, place_key AS Localization_id, event_id AS Puzzle_id,
       country_id AS Country_id, date_key AS Time_id, count(*) AS Number_of_participants
FROM ${hosted_results}
GROUP BY ALL
