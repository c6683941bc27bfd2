SELECT source_table, 'export_' || source_table || '.tsv' AS file_name, wanted
FROM (VALUES
    ('Competitions', ['id', 'name', 'cityName', 'countryId', 'year', 'month', 'day']),
    ('Events', ['id', 'name']),
    ('Countries', ['id', 'continentId', 'name']),
    ('Continents', ['id', 'name']),
    ('Results', ['competitionId', 'eventId', 'personId', 'personCountryId']),
    ('Persons', ['id', 'subid', 'countryId', 'gender'])
) AS manifest (source_table, wanted)
