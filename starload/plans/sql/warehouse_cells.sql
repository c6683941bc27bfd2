-- Every value of the six tables as built, as text.
SELECT table_name, unnest(json_keys(content)) AS column_name,
       unnest(json_extract_string(content, '$.*')) AS cell
FROM (
    SELECT 'Competitions' AS table_name, to_json(built) AS content FROM ${dim_competitions} AS built
    UNION ALL SELECT 'Puzzle', to_json(built) FROM ${dim_puzzle} AS built
    UNION ALL SELECT 'Time', to_json(built) FROM ${dim_time} AS built
    UNION ALL SELECT 'Localization', to_json(built) FROM ${dim_localization} AS built
    UNION ALL SELECT 'Nationality', to_json(built) FROM ${dim_nationality} AS built
    UNION ALL SELECT 'Attendance', to_json(built) FROM ${fact_attendance} AS built
)
