SELECT competition_id, event_id, person_id, row_id, export_no, round_type_id, person_country_id
FROM results
QUALIFY row_id = min(row_id) OVER (PARTITION BY competition_id, event_id, person_id)
