-- Per event day, the twenty cookies with the most flagged views.
, per_cookie AS (
    SELECT event_day AS day, vst_cookie, count(*) FILTER (WHERE is_abnormal = 1.0) AS n_flagged,
        count(*) AS n_views
    FROM views WHERE event_day IS NOT NULL AND vst_cookie IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (WHERE is_abnormal = 1.0) > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, vst_cookie, n_flagged, n_views FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_flagged DESC, vst_cookie ASC) AS rank
    FROM per_cookie
) WHERE rank <= 20
