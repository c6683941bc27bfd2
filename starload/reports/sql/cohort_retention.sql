WITH active AS (
    SELECT person_id, start_year AS active_year,
           min(start_year) OVER (PARTITION BY person_id) AS cohort_year
    FROM results
    JOIN ${first_listings} USING (competition_id)
    WHERE person_id IS NOT NULL AND start_year IS NOT NULL
), cohorts AS (
    SELECT cohort_year, count(DISTINCT person_id) AS cohort_size FROM active GROUP BY cohort_year
)
SELECT cohort_year, active_year, count(DISTINCT person_id) AS n_active, cohort_size,
       n_active / cohort_size AS retention
FROM active
JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, active_year, cohort_size
