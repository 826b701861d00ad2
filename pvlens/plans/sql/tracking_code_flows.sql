-- Flows from the previous page's module (spm_pre segment 2) to the current one (spm_cnt segment 2).
, flows AS (
    SELECT nullif(split_part(spm_pre, '.', 2), '') AS from_b, nullif(split_part(spm_cnt, '.', 2), '') AS to_b,
        vst_cookie
    FROM views
),
pairs AS (
    SELECT from_b, to_b, count(*) AS n_views, count(DISTINCT vst_cookie) AS n_cookies
    FROM flows WHERE from_b IS NOT NULL AND to_b IS NOT NULL GROUP BY ALL
)
SELECT *, n_views / sum(n_views) OVER (PARTITION BY from_b) AS out_share FROM pairs
