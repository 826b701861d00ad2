-- Views, flagged views and cookies per (country, province) located through the address ranges.
, addr AS (
    SELECT *, CASE WHEN regexp_full_match(vst_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
        AND list_max(list_transform(string_split(vst_ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
        THEN list_reduce(list_transform(string_split(vst_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
        END AS u
    FROM views
),
located AS (
    SELECT a.*, r.country_id AS vst_country_id, r.province_id AS vst_province_id
    FROM addr a LEFT JOIN ip_ranges r ON a.u BETWEEN r.ip_from AND r.ip_to
)
SELECT CAST(vst_country_id AS INTEGER) AS vst_country_id, CAST(vst_province_id AS INTEGER) AS vst_province_id,
    count(*) AS n_views, count(*) FILTER (WHERE is_abnormal = 1.0) AS n_flagged,
    count(DISTINCT vst_cookie) AS n_cookies
FROM located GROUP BY ALL
