SELECT competition_id AS Competition_id, place_key AS Localization_id, event_id AS Puzzle_id,
       person_country_id AS Nationality_id, date_key AS Time_id, count(*) AS Number_of_participants,
       count(DISTINCT person_id) AS n_persons, count(*) - count(person_id) AS n_anonymous
FROM ${counted_results}
GROUP BY ALL
