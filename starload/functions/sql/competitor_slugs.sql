SELECT row_id, person_name, ${slug_of_text} AS name_slug
FROM (SELECT *, person_name AS text FROM persons)
