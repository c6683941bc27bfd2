SELECT table_name, unnest(names) AS column_name, unnest(lengths) AS declared_length
FROM (VALUES
    ('Competitions', ['Id', 'Name'], [30, 60]),
    ('Puzzle', ['Id', 'Name'], [30, 40]),
    ('Time', ['Id', 'Date_day', 'Date_month', 'Date_year'], [30]),
    ('Localization', ['Id', 'City', 'Country', 'Continent'], [100, 50, 50, 30]),
    ('Nationality', ['Id', 'Name', 'Continent'], [30, 50, 30]),
    ('Attendance',
     ['Competition_id', 'Localization_id', 'Puzzle_id', 'Nationality_id', 'Time_id',
      'Number_of_participants'],
     [30, 50, 30, 30, 30])
) AS declared (table_name, names, lengths)
