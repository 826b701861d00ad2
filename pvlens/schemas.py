"""Record layouts: raw message, raw log line, wide and narrow detail records."""

from __future__ import annotations

from pyspark.sql import types as T

# Separator between the fields of a raw log line (U+0003, "end of text").
FIELD_SEPARATOR = "\u0003"

# The broker's seven-column message layout.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The 33 fields of a well-formed raw log line, in line order, with their types.
RAW_FIELDS: list[tuple[str, str]] = [
    ("log_version", "int"),
    ("log_time", "bigint"),
    ("log_time_stamp", "bigint"),
    ("js_version", "string"),
    ("vst_cookie", "string"),
    ("vst_ip", "string"),
    ("vst_user_id", "string"),
    ("vst_device_resolution", "string"),
    ("page_pv_id", "string"),
    ("page_url", "string"),
    ("page_type_id", "int"),
    ("page_sub_type_id", "int"),
    ("page_yyid", "string"),
    ("refer_url", "string"),
    ("refer_pv_id", "string"),
    ("source_id", "string"),
    ("content_id", "string"),
    ("media_id", "string"),
    ("spm_cnt", "string"),
    ("spm_pre", "string"),
    ("scm_cnt", "string"),
    ("spm_b_ab", "string"),
    ("spm_c_ab", "string"),
    ("spm_pre_b_ab", "string"),
    ("spm_pre_c_ab", "string"),
    ("trans_code", "string"),
    ("jump", "string"),
    ("is_abnormal", "double"),
    ("abnormal_rule", "string"),
    ("business", "string"),
    ("vst_user_agent", "string"),
    ("ext", "string"),
    ("is_new_user", "int"),
]
RAW_FIELD_NAMES = [name for name, _ in RAW_FIELDS]

# The declared 44-column detail schema ("narrow"), in declared order.
NARROW_COLUMNS: list[tuple[str, str]] = [
    ("log_version", "int"),
    ("log_time", "bigint"),
    ("log_time_stamp", "bigint"),
    ("js_version", "string"),
    ("vst_cookie", "string"),
    ("vst_device_id", "int"),
    ("vst_browser_id", "int"),
    ("vst_device_type", "string"),
    ("vst_device_resolution", "string"),
    ("vst_os_type", "string"),
    ("vst_os_version", "string"),
    ("vst_browser_type", "string"),
    ("vst_browser_version", "string"),
    ("page_pv_id", "string"),
    ("page_url", "string"),
    ("page_url_no_params", "string"),
    ("page_url_host", "string"),
    ("page_type_id", "int"),
    ("page_type", "string"),
    ("refer_url", "string"),
    ("refer_url_no_params", "string"),
    ("refer_url_host", "string"),
    ("refer_pv_id", "string"),
    ("source_id", "string"),
    ("spm_cnt", "string"),
    ("spm_pre", "string"),
    ("scm_cnt", "string"),
    ("spm_cnt_a", "string"),
    ("spm_cnt_b", "string"),
    ("spm_pre_a", "string"),
    ("spm_pre_b", "string"),
    ("spm_pre_c", "string"),
    ("spm_pre_d", "string"),
    ("scm_cnt_a", "string"),
    ("scm_cnt_b", "string"),
    ("scm_cnt_c", "string"),
    ("scm_cnt_d", "string"),
    ("is_crawler", "int"),
    ("is_abnormal", "double"),
    ("abnormal_rule", "string"),
    ("business", "string"),
    ("vst_user_agent", "string"),
    ("ext", "string"),
    ("is_new_user", "int"),
]
NARROW_NAMES = [name for name, _ in NARROW_COLUMNS]

# The full 67-column detail record ("wide"), in record order.
WIDE_COLUMNS: list[tuple[str, str]] = [
    ("log_version", "int"),
    ("log_time", "bigint"),
    ("log_time_stamp", "bigint"),
    ("js_version", "string"),
    ("vst_cookie", "string"),
    ("vst_ip", "string"),
    ("vst_country_id", "int"),
    ("vst_province_id", "int"),
    ("vst_city_id", "int"),
    ("vst_user_id", "string"),
    ("vst_device_id", "int"),
    ("vst_os_id", "int"),
    ("vst_browser_id", "int"),
    ("vst_device_type", "string"),
    ("vst_device_brand", "string"),
    ("vst_device_model", "string"),
    ("vst_device_resolution", "string"),
    ("vst_os_type", "string"),
    ("vst_os_version", "string"),
    ("vst_browser_type", "string"),
    ("vst_browser_version", "string"),
    ("page_pv_id", "string"),
    ("page_url", "string"),
    ("page_url_no_params", "string"),
    ("page_url_host", "string"),
    ("page_type_id", "int"),
    ("page_type", "string"),
    ("page_sub_type_id", "int"),
    ("page_sub_type", "string"),
    ("page_yyid", "string"),
    ("refer_url", "string"),
    ("refer_url_no_params", "string"),
    ("refer_url_host", "string"),
    ("refer_pv_id", "string"),
    ("source_id", "string"),
    ("source_first_id", "string"),
    ("source_second_id", "string"),
    ("source_third_id", "string"),
    ("source_fourth_id", "string"),
    ("content_id", "string"),
    ("media_id", "string"),
    ("spm_cnt", "string"),
    ("spm_pre", "string"),
    ("scm_cnt", "string"),
    ("spm_cnt_a", "string"),
    ("spm_cnt_b", "string"),
    ("spm_pre_a", "string"),
    ("spm_pre_b", "string"),
    ("spm_pre_c", "string"),
    ("spm_pre_d", "string"),
    ("scm_cnt_a", "string"),
    ("scm_cnt_b", "string"),
    ("scm_cnt_c", "string"),
    ("scm_cnt_d", "string"),
    ("spm_b_ab", "string"),
    ("spm_c_ab", "string"),
    ("spm_pre_b_ab", "string"),
    ("spm_pre_c_ab", "string"),
    ("trans_code", "string"),
    ("jump", "string"),
    ("is_crawler", "int"),
    ("is_abnormal", "double"),
    ("abnormal_rule", "string"),
    ("business", "string"),
    ("vst_user_agent", "string"),
    ("ext", "string"),
    ("is_new_user", "int"),
]
WIDE_NAMES = [name for name, _ in WIDE_COLUMNS]

# Coordinates that identify a delivered message.
MESSAGE_COORDINATES = ["partition", "offset"]

# Names of the eight model feature slots, in the order the saved models index them.
FEATURE_SLOTS = ["f0", "f1", "f2", "f3", "f4", "f5", "f6", "f7"]


def ddl(columns: list[tuple[str, str]]) -> str:
    """Render a column list as a DDL string, e.g. ``"a INT, b STRING"``."""
    return ", ".join(f"`{name}` {typ.upper()}" for name, typ in columns)


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from a column list."""
    return T.StructType.fromDDL(ddl(columns))
