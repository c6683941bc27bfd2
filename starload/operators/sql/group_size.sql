SELECT row_id, competition_id, event_id, person_country_id,
       count(*) OVER (PARTITION BY competition_id, event_id, person_country_id) AS group_size
FROM results
WHERE competition_id IS NOT NULL AND event_id IS NOT NULL AND person_country_id IS NOT NULL
