-- One row per kept page view with its delivery coordinates and copy count.
SELECT "partition", "offset", "timestamp", page_pv_id, vst_cookie, CAST(n_copies AS BIGINT) AS n_copies
FROM views
