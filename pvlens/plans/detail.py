"""Named jobs over parsed page views: each enrichment, the detail layouts, the model
features and the outgoing message key and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.operators import enrich
from pvlens.operators.detail import conform_to_schema as conform, message_key as key_of
from pvlens.operators.detail import project_narrow, project_wide, record_json
from pvlens.plans.inputs import (
    DEFAULT_AS_OF,
    agent_rules,
    detail_rows,
    feature_rows,
    load_model_set,
    parsed_lines,
)
from pvlens.operators.features import with_slots
from pvlens.operators.scoring import segment_score
from pvlens.schemas import FEATURE_SLOTS, WIDE_NAMES
from pvlens.sources.tables import read_table

COORDS = ["partition", "offset"]


def enrich_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and referrer URLs without query or fragment, and their hosts."""
    rows = enrich.enrich_urls(parsed_lines(spark, tables_dir))
    return rows.select(
        *COORDS, "page_url", "page_url_no_params", "page_url_host",
        "refer_url", "refer_url_no_params", "refer_url_host",
    )


def enrich_tracking_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three dotted tracking codes split into segments."""
    rows = enrich.enrich_tracking_codes(parsed_lines(spark, tables_dir))
    return rows.select(
        *COORDS, "spm_cnt", "spm_pre", "scm_cnt", "spm_cnt_a", "spm_cnt_b",
        "spm_pre_a", "spm_pre_b", "spm_pre_c", "spm_pre_d",
        "scm_cnt_a", "scm_cnt_b", "scm_cnt_c", "scm_cnt_d",
    )


def enrich_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device, brand, OS and browser from the ordered agent rules."""
    rows = enrich.enrich_user_agents(parsed_lines(spark, tables_dir), agent_rules(spark, tables_dir))
    return rows.select(
        *COORDS, "vst_user_agent", "vst_device_id", "vst_device_type", "vst_device_brand",
        "vst_device_model", "vst_os_id", "vst_os_type", "vst_os_version",
        "vst_browser_id", "vst_browser_type", "vst_browser_version",
    )


def flag_crawlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_crawler from the crawler-family agent rules."""
    rows = enrich.enrich_crawler_flag(parsed_lines(spark, tables_dir), agent_rules(spark, tables_dir))
    return rows.select(*COORDS, "vst_user_agent", "is_crawler")


def enrich_geo_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, province and city of the visitor address."""
    rows = enrich.enrich_geo(parsed_lines(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"))
    return rows.select(*COORDS, "vst_ip", "vst_country_id", "vst_province_id", "vst_city_id")


def enrich_page_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page type and subtype names."""
    rows = enrich.enrich_page_types(parsed_lines(spark, tables_dir), read_table(spark, tables_dir, "page_types"))
    return rows.select(*COORDS, "page_type_id", "page_sub_type_id", "page_type", "page_sub_type")


def enrich_source_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four traffic-source levels of each view."""
    rows = enrich.enrich_source_levels(
        parsed_lines(spark, tables_dir), read_table(spark, tables_dir, "traffic_sources")
    )
    return rows.select(
        *COORDS, "source_id", "source_first_id", "source_second_id", "source_third_id", "source_fourth_id"
    )


def project_wide_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide detail record (67 columns) of every parsed line, with partition and offset."""
    return project_wide(detail_rows(spark, tables_dir), keep=COORDS)


def project_narrow_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44 declared detail columns in declared order, with partition and offset."""
    return project_narrow(detail_rows(spark, tables_dir), keep=COORDS)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared 44-column schema imposed by name, order and type."""
    return conform(detail_rows(spark, tables_dir))


def feature_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir).select(*COORDS, "vst_ip", "f_ip")


def feature_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir).select(
        *COORDS, "f_device_id", "f_browser_id", "f_page_type_id", "f_is_new_user"
    )


def feature_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir).select(*COORDS, "vst_device_resolution", "f_res_w", "f_res_h")


def feature_source_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir).select(*COORDS, "source_id", "f_source_id")


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incoming flag as label, then slots f0 .. f7."""
    return feature_rows(spark, tables_dir).select(*COORDS, "label", *FEATURE_SLOTS)


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight slots as one fixed-order array."""
    rows = feature_rows(spark, tables_dir)
    return rows.select(*COORDS, F.array(*[F.col(s) for s in FEATURE_SLOTS]).alias("features"))


def message_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output message key of each parsed line."""
    rows = parsed_lines(spark, tables_dir)
    return rows.select(*COORDS, key_of(F.col("spm_cnt"), F.col("page_pv_id")).alias("key"))


def scored_detail(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  parsed: DataFrame | None = None) -> DataFrame:
    """Wide detail rows with is_abnormal replaced by the segment forest score."""
    wap, pc = load_model_set(spark, tables_dir, as_of).require_forests()
    slotted = with_slots(detail_rows(spark, tables_dir, parsed))
    return slotted.withColumn("is_abnormal", segment_score(F.col("business"), wap, pc))


def serialize_records(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each scored wide record as the JSON message value."""
    rows = scored_detail(spark, tables_dir, as_of)
    return rows.select(*COORDS, record_json(WIDE_NAMES).alias("value"))

