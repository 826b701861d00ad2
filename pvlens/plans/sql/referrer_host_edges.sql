-- Referrer-host to page-host edges with distinct cookies.
, hosts AS (
    SELECT vst_cookie,
        lower(nullif(regexp_extract(nullif(regexp_replace(refer_url, '(?s)[?#].*', ''), ''),
            '^[A-Za-z0-9+.\-]+://(?:[^/@]*@)?([^/:]*)', 1), '')) AS from_host,
        lower(nullif(regexp_extract(nullif(regexp_replace(page_url, '(?s)[?#].*', ''), ''),
            '^[A-Za-z0-9+.\-]+://(?:[^/@]*@)?([^/:]*)', 1), '')) AS to_host
    FROM views
)
SELECT from_host, to_host, count(*) AS n_views, count(DISTINCT vst_cookie) AS n_cookies,
    from_host = to_host AS self
FROM hosts WHERE from_host IS NOT NULL AND to_host IS NOT NULL GROUP BY ALL
