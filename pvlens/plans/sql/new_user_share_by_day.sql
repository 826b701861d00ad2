-- Share of each event day's cookies marked new on at least one view.
, per_cookie AS (
    SELECT event_day AS day, vst_cookie, bool_or(coalesce(is_new_user = 1, false)) AS is_new
    FROM views WHERE event_day IS NOT NULL AND vst_cookie IS NOT NULL GROUP BY ALL
)
SELECT day, count(*) AS n_cookies, count(*) FILTER (WHERE is_new) AS n_new_cookies,
    count(*) FILTER (WHERE is_new) / count(*) AS new_share
FROM per_cookie GROUP BY day
