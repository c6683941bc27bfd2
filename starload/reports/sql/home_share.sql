SELECT country_id AS Country_id, start_year AS date_year,
       count(*) FILTER (person_country_id = country_id) AS n_home,
       count(*) FILTER (person_country_id != country_id) AS n_foreign,
       count(*) FILTER (person_country_id IS NULL) AS n_unknown,
       count(DISTINCT nullif(person_country_id, country_id)) AS n_foreign_countries,
       n_home / nullif(n_home + n_foreign, 0) AS home_share
FROM ${hosted_results}
GROUP BY country_id, start_year
