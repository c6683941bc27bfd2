SELECT Competition_id, Localization_id, Puzzle_id, Nationality_id, Time_id,
       CAST(sum(Number_of_participants) AS BIGINT) AS Number_of_participants,
       min(export_no) AS first_export_no,
       max(export_no) AS last_export_no,
       CAST(count(*) AS INTEGER) AS n_batches
FROM ${incremental_load}
GROUP BY ALL
