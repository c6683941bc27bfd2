SELECT * FROM ${hosted_results} WHERE person_country_id IS NOT NULL
