WITH offers AS (
    SELECT feed, version, page_id,
           row_number() OVER (PARTITION BY feed ORDER BY fetched_at DESC, page_id DESC) AS age
    FROM ${first_matching_link}
    JOIN index_pages USING (page_id, feed)
)
SELECT feed, version, count(*) AS n_pages, arg_max(page_id, age) AS first_page_id,
       arg_min(page_id, age) AS last_page_id, min(age) = 1 AS is_current
FROM offers
GROUP BY ALL
