SELECT * RENAME (
    competition_id AS competitionId,
    event_id AS eventId,
    person_id AS personId,
    person_country_id AS personCountryId
)
FROM results
