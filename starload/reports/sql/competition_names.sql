SELECT competition_id AS Competition_id, arg_min(competition_name, row_id) AS competition_name
FROM ${complete_competitions}
GROUP BY ALL
