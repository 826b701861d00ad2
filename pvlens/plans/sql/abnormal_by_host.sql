-- Views, flagged views and distinct cookies per lower-cased page host.
, hosts AS (
    SELECT *, lower(nullif(regexp_extract(
        nullif(regexp_replace(page_url, '(?s)[?#].*', ''), ''),
        '^[A-Za-z0-9+.\-]+://(?:[^/@]*@)?([^/:]*)', 1), '')) AS host
    FROM views
)
SELECT host, count(*) AS n_views, count(*) FILTER (WHERE is_abnormal = 1.0) AS n_flagged,
    count(*) FILTER (WHERE is_abnormal = 1.0) / count(*) AS flagged_share,
    count(DISTINCT vst_cookie) AS n_cookies
FROM hosts GROUP BY host
