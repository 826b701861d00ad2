-- Views per broker day and lateness band.
, lags AS (
    SELECT broker_day AS day, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - log_time AS lag_s
    FROM views
)
SELECT day, CASE WHEN lag_s IS NULL THEN 'unknown' WHEN lag_s < 0 THEN 'ahead' WHEN lag_s < 60 THEN 'on_time'
        WHEN lag_s < 3600 THEN 'minutes' WHEN lag_s < 86400 THEN 'hours' ELSE 'days' END AS band,
    count(*) AS n_views, max(lag_s) AS max_lag_s
FROM lags GROUP BY ALL
