"""The eight model features as Column expressions.

The saved models index features by slot, so the formulas and the -1 sentinels
are a contract: they reproduce what the models were trained on, including the
signed 32-bit wrap-around of the packed IP address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvlens.functions.numbers import decimal_number, signed_int32, wrap_int32

SENTINEL = -1.0
IP_SCALE = 1_000_000.0


def ip_feature(ip: Column) -> Column:
    """Slot 0: the dotted address packed as a signed 32-bit integer, divided by 1e6.

    Four leading dot-separated parts must each be an optionally signed integer that
    fits 32 bits; extra parts are ignored and octets are not range-checked.  Any
    failure packs to -1 before scaling, so a bad address gives -0.000001.
    """
    parts = F.split(ip, r"\.", -1)
    packed = F.aggregate(F.slice(parts, 1, 4), F.lit(0).cast("bigint"), lambda packed, octet: packed * 256 + signed_int32(octet))
    n = F.coalesce(F.when(F.size(parts) >= 4, wrap_int32(packed)), F.lit(-1))
    return n.cast("double") / F.lit(IP_SCALE)


def id_feature(value: Column) -> Column:
    """Slots 1, 2, 5 and 7: an integer as a double, -1 when NULL."""
    return F.coalesce(value.cast("double"), F.lit(SENTINEL))


def resolution_parts(resolution: Column) -> tuple[Column, Column]:
    """Slots 3 and 4: width and height of ``W_H``; both -1 if either part is not a number."""
    parts = F.split(resolution, "_", -1)
    width = decimal_number(F.get(parts, 0))
    height = decimal_number(F.get(parts, 1))
    ok = F.coalesce(F.size(parts) >= 2, F.lit(False)) & width.isNotNull() & height.isNotNull()
    return (
        F.when(ok, width).otherwise(F.lit(SENTINEL)),
        F.when(ok, height).otherwise(F.lit(SENTINEL)),
    )


def source_feature(source_id: Column) -> Column:
    """Slot 6: the traffic source id read as a decimal number, -1 when it is not one."""
    return F.coalesce(decimal_number(source_id), F.lit(SENTINEL))


def label_feature(is_abnormal: Column) -> Column:
    """The incoming abnormal flag as the label, -1 when NULL."""
    return F.coalesce(is_abnormal.cast("double"), F.lit(SENTINEL))
