SELECT Id, City, Country, Continent, export_no
FROM ${located_competitions}
JOIN competitions USING (row_id)
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY export_no, file_order) = 1
