-- Daily flagged share per cleaned segment and its change from the previous calendar day.
, daily AS (
    SELECT event_day AS day, coalesce(nullif(lower(trim(business)), ''), 'unknown') AS segment,
        count(*) AS n_views, count(*) FILTER (WHERE is_abnormal = 1.0) AS n_flagged
    FROM views WHERE event_day IS NOT NULL
    GROUP BY ALL
)
SELECT d.day, d.segment, d.n_views, d.n_flagged, d.n_flagged / d.n_views AS flagged_share,
    d.n_flagged / d.n_views - p.n_flagged / p.n_views AS share_change
FROM daily d LEFT JOIN daily p ON p.segment = d.segment AND p.day = d.day - 1
