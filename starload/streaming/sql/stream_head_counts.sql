SELECT competition_id, count(DISTINCT person_id) AS n_persons,
       count(DISTINCT (person_id, event_id)) FILTER (event_id IS NOT NULL) AS n_entries
FROM results
WHERE competition_id IS NOT NULL AND person_id IS NOT NULL
GROUP BY competition_id
