SELECT DISTINCT competition_id, event_id, person_id, person_country_id FROM results
