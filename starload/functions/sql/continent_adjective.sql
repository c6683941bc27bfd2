-- An expression: the adjective of the column `continent_name`.
CASE continent_name WHEN 'Multiple Continents' THEN 'Multiple' ELSE continent_name || 'n' END
