SELECT 'Competitions' AS table_name, Id FROM ${dim_competitions}
UNION ALL SELECT 'Puzzle', Id FROM ${dim_puzzle}
UNION ALL SELECT 'Time', Id FROM ${dim_time}
UNION ALL SELECT 'Localization', Id FROM ${dim_localization}
UNION ALL SELECT 'Nationality', Id FROM ${dim_nationality}
