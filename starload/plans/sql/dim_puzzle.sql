SELECT event_id AS Id, event_name AS Name
FROM puzzle_events
WHERE event_id IS NOT NULL AND event_name IS NOT NULL
