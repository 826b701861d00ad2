"""Feature extraction over parsed and enriched page views.

Features are computed by name from the wide record before any narrowing, in the
fixed slot order f0 to f7 that the saved models index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.functions.features import (
    id_feature,
    ip_feature,
    label_feature,
    resolution_parts,
    source_feature,
)
from pvlens.schemas import FEATURE_SLOTS


def with_feature_columns(views: DataFrame) -> DataFrame:
    """Add the named feature columns f_ip ... f_is_new_user (device and browser ids must be present)."""
    width, height = resolution_parts(F.col("vst_device_resolution"))
    return views.withColumns(
        {
            "f_ip": ip_feature(F.col("vst_ip")),
            "f_device_id": id_feature(F.col("vst_device_id")),
            "f_browser_id": id_feature(F.col("vst_browser_id")),
            "f_res_w": width,
            "f_res_h": height,
            "f_page_type_id": id_feature(F.col("page_type_id")),
            "f_source_id": source_feature(F.col("source_id")),
            "f_is_new_user": id_feature(F.col("is_new_user")),
        }
    )


# Named feature columns in slot order f0 .. f7.
FEATURE_COLUMNS = [
    "f_ip",
    "f_device_id",
    "f_browser_id",
    "f_res_w",
    "f_res_h",
    "f_page_type_id",
    "f_source_id",
    "f_is_new_user",
]


def with_slots(views: DataFrame) -> DataFrame:
    """Add the label and the slot columns f0 .. f7."""
    named = with_feature_columns(views)
    slots = {slot: F.col(name) for slot, name in zip(FEATURE_SLOTS, FEATURE_COLUMNS)}
    slots["label"] = label_feature(F.col("is_abnormal"))
    return named.withColumns(slots)


def feature_array(views_with_slots: DataFrame) -> DataFrame:
    """Add ``features``: the eight slots as one ARRAY<DOUBLE> in slot order."""
    return views_with_slots.withColumn("features", F.array(*[F.col(s) for s in FEATURE_SLOTS]))
