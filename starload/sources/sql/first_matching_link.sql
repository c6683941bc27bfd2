SELECT page_id, feed, url,
       split_part(url, '/', -1) AS file_name,
       split_part(file_name, '.', 1) AS version
FROM (
    SELECT page_id, feed, base_url || arg_min(href, pos) AS url
    FROM index_pages
    JOIN ${link_extract} USING (page_id)
    WHERE ends_with(href, 'Z.tsv.zip')
    GROUP BY page_id, feed, base_url
)
