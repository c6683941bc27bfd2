SELECT Id, City, Country, Continent
FROM ${located_competitions}
QUALIFY file_order = min(file_order) OVER (PARTITION BY Id)
