WITH yearly AS (
    SELECT person_country_id AS Nationality_id, start_year AS date_year, count(*) AS participants
    FROM ${counted_results}
    GROUP BY ALL
)
SELECT yearly.*,
       participants / sum(participants) OVER (PARTITION BY date_year) AS share,
       CAST(rank() OVER (PARTITION BY date_year ORDER BY participants DESC) AS INTEGER)
           AS year_rank,
       coalesce(year_before, 0) AS previous_participants,
       (participants - year_before) / year_before AS growth
FROM yearly
LEFT JOIN (
    SELECT Nationality_id, date_year + 1::BIGINT AS date_year, participants AS year_before
    FROM yearly
) USING (Nationality_id, date_year)
