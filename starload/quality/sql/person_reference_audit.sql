WITH claims AS (
    SELECT person_id, person_country_id, count(*) AS n_results, min(row_id) AS first_row_id
    FROM results
    WHERE person_id IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT person_id, person_country_id,
           CASE WHEN NOT EXISTS (FROM persons WHERE person_id = claims.person_id)
                    THEN 'unknown_person'
                WHEN person_country_id IS NOT NULL AND NOT EXISTS (
                    FROM persons
                    WHERE person_id = claims.person_id AND country_id = person_country_id
                ) THEN 'unknown_nationality' END AS problem,
           n_results, first_row_id
    FROM claims
)
SELECT * FROM judged WHERE problem IS NOT NULL
