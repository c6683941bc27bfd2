SELECT row_id,
       date_key,
       CASE WHEN start_year BETWEEN 1 AND 9999
            THEN try(make_date(start_year, start_month, start_day)) END AS start_date
FROM ${keyed_competitions}
