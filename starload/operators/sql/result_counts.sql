SELECT competition_id, event_id, person_country_id, count(*) AS n_results
FROM results
WHERE competition_id IS NOT NULL AND event_id IS NOT NULL AND person_country_id IS NOT NULL
GROUP BY ALL
