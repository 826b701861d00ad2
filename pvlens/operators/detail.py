"""Detail records: the enrichment chain from staging rows to the wide record, the
narrow projection, schema conformance, message keys and the JSON message value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.operators import enrich
from pvlens.schemas import NARROW_COLUMNS, NARROW_NAMES, WIDE_NAMES


class Lookups:
    """Prepared enrichment inputs: compiled agent rules and the lookup tables.

    The tables are counted once here, not again for every batch of a stream.
    """

    def __init__(self, agent_rules: DataFrame, ip_ranges: DataFrame, page_types: DataFrame,
                 traffic_sources: DataFrame):
        self.rules = enrich.load_agent_rules(agent_rules)
        self.ip_buckets = enrich.checked_broadcast(enrich.ip_range_buckets(ip_ranges))
        self.page_types = enrich.checked_broadcast(enrich.page_type_names(page_types))
        self.source_levels = enrich.checked_broadcast(enrich.source_levels(traffic_sources))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Lookups":
        return cls(tables["agent_rules"], tables["ip_ranges"], tables["page_types"],
                   tables["traffic_sources"])


def ods_to_detail(staging: DataFrame, lookups: Lookups) -> DataFrame:
    """Parsed staging rows to wide detail rows, one for one.

    Message columns present in the input (partition, offset, timestamp, ...) are
    carried along so callers can trace each record to its message.
    """
    out = enrich.enrich_tracking_codes(staging)
    out = enrich.enrich_user_agents(out, lookups.rules)
    out = enrich.enrich_crawler_flag(out, lookups.rules)
    out = enrich.join_geo(out, lookups.ip_buckets)
    out = enrich.join_page_types(out, lookups.page_types)
    out = enrich.join_source_levels(out, lookups.source_levels)
    # URLs come after the joins, where Spark compiles another method: one for all this would be too long to run fast.
    return enrich.enrich_urls(out)


def project_wide(detail: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The 67 wide columns in record order, after any ``keep`` columns."""
    return detail.select(*keep, *WIDE_NAMES)


def project_narrow(detail: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The 44 declared columns in declared order, after any ``keep`` columns."""
    return detail.select(*keep, *NARROW_NAMES)


def conform_to_schema(detail: DataFrame, columns: list[tuple[str, str]] = NARROW_COLUMNS) -> DataFrame:
    """Exactly the declared columns, by name, in declared order and declared types.

    A declared column missing from the input is an error, never a silent NULL.
    """
    present = set(detail.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return detail.select(*[F.col(name).cast(typ).alias(name) for name, typ in columns])


def message_key(spm_cnt: Column, page_pv_id: Column) -> Column:
    """``spm_cnt + '.' + page_pv_id``, printing a missing part as ``null``."""
    return F.concat(F.coalesce(spm_cnt, F.lit("null")), F.lit("."), F.coalesce(page_pv_id, F.lit("null")))


def record_json(columns: list[str] = WIDE_NAMES) -> Column:
    """The record as one JSON object with every column present; NULL is JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
