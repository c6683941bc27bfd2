SELECT row_id, ${slug_of_text} AS name_slug, place_key, date_key
FROM (SELECT *, competition_name AS text FROM ${keyed_competitions})
