SELECT Id, City, Country, Continent, count(DISTINCT row_id) AS n_competitions,
       min(file_order) = min(min(file_order)) OVER (PARTITION BY Id) AS is_kept
FROM ${located_competitions}
GROUP BY Id, City, Country, Continent
QUALIFY count(*) OVER (PARTITION BY Id) > 1
