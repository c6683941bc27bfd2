-- An expression: the column `place` in lower case. DuckDB's lower() lacks the word-final sigma.
lower(regexp_replace(
    place,
    '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}.:'']*)Σ([\p{Mn}.:'']*($|[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}.:'']))',
    '\1ς\2',
    'g'
))
