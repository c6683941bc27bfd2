SELECT greatest(export_no, listed_in) AS export_no, competition_id AS Competition_id,
       place_key AS Localization_id, event_id AS Puzzle_id, person_country_id AS Nationality_id,
       date_key AS Time_id, count(*) AS Number_of_participants
FROM ${counted_results}
GROUP BY ALL
