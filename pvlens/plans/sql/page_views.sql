-- Staging rows and de-duplicated page views, as DuckDB common table expressions.
-- parsed: every message whose value splits into exactly 33 fields on U+0003, typed.
-- views: one row per page_pv_id (earliest broker timestamp, partition, offset),
--        plus NULL-id rows once per (partition, offset), with n_copies.
WITH msg AS (
    SELECT "partition", "offset", "timestamp", key, value, string_split(value, chr(3)) AS f
    FROM pv_messages
    WHERE value IS NOT NULL
),
parsed AS (
    SELECT
        "partition", "offset", "timestamp",
        CASE WHEN regexp_full_match(nullif(f[1], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[1], '') AS INTEGER) END AS log_version,
        CASE WHEN regexp_full_match(nullif(f[2], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[2], '') AS BIGINT) END AS log_time,
        CASE WHEN regexp_full_match(nullif(f[3], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[3], '') AS BIGINT) END AS log_time_stamp,
        nullif(f[4], '') AS js_version,
        nullif(f[5], '') AS vst_cookie,
        nullif(f[6], '') AS vst_ip,
        nullif(f[7], '') AS vst_user_id,
        nullif(f[8], '') AS vst_device_resolution,
        nullif(f[9], '') AS page_pv_id,
        nullif(f[10], '') AS page_url,
        CASE WHEN regexp_full_match(nullif(f[11], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[11], '') AS INTEGER) END AS page_type_id,
        CASE WHEN regexp_full_match(nullif(f[12], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[12], '') AS INTEGER) END AS page_sub_type_id,
        nullif(f[13], '') AS page_yyid,
        nullif(f[14], '') AS refer_url,
        nullif(f[15], '') AS refer_pv_id,
        nullif(f[16], '') AS source_id,
        nullif(f[17], '') AS content_id,
        nullif(f[18], '') AS media_id,
        nullif(f[19], '') AS spm_cnt,
        nullif(f[20], '') AS spm_pre,
        nullif(f[21], '') AS scm_cnt,
        nullif(f[22], '') AS spm_b_ab,
        nullif(f[23], '') AS spm_c_ab,
        nullif(f[24], '') AS spm_pre_b_ab,
        nullif(f[25], '') AS spm_pre_c_ab,
        nullif(f[26], '') AS trans_code,
        nullif(f[27], '') AS jump,
        CASE WHEN regexp_full_match(nullif(f[28], ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(f[28], '') AS DOUBLE) END AS is_abnormal,
        nullif(f[29], '') AS abnormal_rule,
        nullif(f[30], '') AS business,
        nullif(f[31], '') AS vst_user_agent,
        nullif(f[32], '') AS ext,
        CASE WHEN regexp_full_match(nullif(f[33], ''), '-?[0-9]+') THEN TRY_CAST(nullif(f[33], '') AS INTEGER) END AS is_new_user
    FROM msg
    WHERE len(f) = 33
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY page_pv_id ORDER BY "timestamp", "partition", "offset") AS _rn,
        count(*) OVER (PARTITION BY page_pv_id) AS n_copies
    FROM parsed WHERE page_pv_id IS NOT NULL
    UNION ALL
    SELECT *,
        row_number() OVER (PARTITION BY "partition", "offset") AS _rn,
        1 AS n_copies
    FROM parsed WHERE page_pv_id IS NULL
),
views AS (
    SELECT * EXCLUDE (_rn),
        DATE '1970-01-01' + CAST(floor(log_time / 86400) AS INTEGER) AS event_day,
        DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS broker_day
    FROM ranked WHERE _rn = 1
)
