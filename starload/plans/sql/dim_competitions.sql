SELECT competition_id AS Id, competition_name AS Name FROM ${complete_competitions}
