SELECT person_id, row_id, subid, NULL AS competition_id FROM persons
UNION ALL
SELECT person_id, row_id, NULL, competition_id FROM results
