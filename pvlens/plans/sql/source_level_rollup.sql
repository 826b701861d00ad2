-- Views and flagged views rolled up the traffic-source hierarchy with a grand total.
, lv AS (
    SELECT v.is_abnormal, s.source_first_id, s.source_second_id, s.source_third_id
    FROM views v LEFT JOIN traffic_sources s ON v.source_id = s.source_id
)
SELECT CAST(3 - (grouping(source_first_id) + grouping(source_second_id) + grouping(source_third_id)) AS INTEGER)
        AS level,
    source_first_id, source_second_id, source_third_id,
    count(*) AS n_views, count(*) FILTER (WHERE is_abnormal = 1.0) AS n_flagged
FROM lv GROUP BY ROLLUP (source_first_id, source_second_id, source_third_id)
