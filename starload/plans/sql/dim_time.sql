SELECT DISTINCT date_key AS Id, start_day AS Date_day, start_month AS Date_month,
       start_year AS Date_year
FROM ${keyed_competitions}
WHERE date_key IS NOT NULL
