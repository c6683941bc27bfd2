WITH visible AS (
    SELECT page_id,
           regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script|<style\b.*?</style', '', 'g')
               AS html
    FROM index_pages
), anchors AS (
    SELECT page_id, tag_no,
           list_filter(
               regexp_extract_all(tag[3:], '[^\s/>=]+(\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*))?'),
               lambda attribute: regexp_matches(attribute, '(?i)^href\s*=')
           )[1] AS attribute
    FROM visible,
         unnest(regexp_extract_all(html, '(?i)<a\s("[^"]*"|''[^'']*''|[^>])*>'))
             WITH ORDINALITY AS tags (tag, tag_no)
), targets AS (
    SELECT page_id, tag_no,
           regexp_replace(attribute, '(?s)^[^=]*=\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS target
    FROM anchors
    WHERE attribute IS NOT NULL
)
SELECT page_id,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_no) AS INTEGER) AS pos,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(target, '(?s)&#?\w+;|.'),
           lambda piece: CASE
               WHEN piece ILIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
               WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
               WHEN piece = '&amp;' THEN '&'
               WHEN piece = '&lt;' THEN '<'
               WHEN piece = '&gt;' THEN '>'
               WHEN piece = '&quot;' THEN '"'
               WHEN piece = '&apos;' THEN ''''
               ELSE piece END
       ), ''), '') AS href
FROM targets
