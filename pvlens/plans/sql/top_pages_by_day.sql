-- Per event day, the ten most viewed pages by URL without query.
, pages AS (
    SELECT event_day AS day, nullif(regexp_replace(page_url, '(?s)[?#].*', ''), '') AS page, vst_cookie
    FROM views
),
per_page AS (
    SELECT day, page, count(*) AS n_views, count(DISTINCT vst_cookie) AS n_cookies
    FROM pages WHERE day IS NOT NULL AND page IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, page, n_views, n_cookies FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_views DESC, page ASC) AS rank FROM per_page
) WHERE rank <= 10
