SELECT country_name AS Id, lookup_value AS Name, adjective AS Continent
FROM ${named_countries}
LEFT JOIN ${demonyms} ON lookup_key = country_name
