WITH used AS (
    SELECT unnest(['Competition_id', 'Puzzle_id', 'Time_id', 'Localization_id', 'Nationality_id'])
               AS fk,
           unnest([Competition_id, Puzzle_id, Time_id, Localization_id, Nationality_id]) AS Id,
           unnest(['Competitions', 'Puzzle', 'Time', 'Localization', 'Nationality']) AS table_name,
           Number_of_participants
    FROM ${fact_attendance}
)
SELECT fk, Id AS key_value, count(*) AS n_rows,
       CAST(sum(Number_of_participants) AS BIGINT) AS participants
FROM used
ANTI JOIN ${dimension_ids} USING (table_name, Id)
GROUP BY ALL
