-- The competition records of the unpacked feeds that can carry facts.
WITH competitions AS ${competition_records}
SELECT feed, export_no, competition_id, place_key, date_key
FROM ${keyed_competitions}
WHERE place_key IS NOT NULL AND date_key IS NOT NULL
