"""URL, tracking-code, address and time expressions used by the enrichment steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL's scheme, '://', an optional 'user@' part and the host (group 1), which
# ends at the first '/' or ':'.
URL_HOST = r"\A[A-Za-z0-9+.\-]+://(?:[^/@]*@)?([^/:]*)"
# Four dot-separated groups of one to three decimal digits, each up to 255, nothing else.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# The last epoch second that Spark's timestamps hold; beyond it, either way, there is no date.
MAX_ABS_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def url_without_params(url: Column) -> Column:
    """The URL with everything from its first '?' or '#' removed; empty gives NULL."""
    return F.nullif(F.substring_index(F.substring_index(url, "?", 1), "#", 1), F.lit(""))


def url_host(url_no_params: Column) -> Column:
    """Lower-cased host of a URL of the form ``scheme://[user@]host[:port][/...]``, else NULL."""
    return F.lower(F.nullif(F.regexp_extract(url_no_params, URL_HOST, 1), F.lit("")))


def code_segment(code: Column, n: int) -> Column:
    """Segment ``n`` (1-based) of a dotted tracking code; absent or empty gives NULL."""
    return F.nullif(F.split_part(code, F.lit("."), F.lit(n)), F.lit(""))


def ipv4_unsigned(ip: Column) -> Column:
    """The unsigned 32-bit value of a strict dotted-quad address, else NULL."""
    value = F.aggregate(F.split(ip, r"\."), F.lit(0).cast("bigint"), lambda packed, octet: packed * 256 + octet.try_cast("bigint"))
    return F.when(ip.rlike(DOTTED_QUAD), value)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    sane = seconds.between(-MAX_ABS_EPOCH_SECONDS, MAX_ABS_EPOCH_SECONDS)
    return F.when(sane, F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    sane = seconds.between(-MAX_ABS_EPOCH_SECONDS, MAX_ABS_EPOCH_SECONDS)
    return F.when(sane, F.timestamp_seconds(seconds))


def timestamp_to_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def timestamp_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, truncated towards negative infinity."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_SECOND).cast("bigint")


def timestamp_to_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    hour = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hour)))


def date_to_yyyymmdd(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd")
