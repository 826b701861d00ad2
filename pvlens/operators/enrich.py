"""Enrichment of parsed page views: URLs, tracking codes, user agents, crawler flag,
geography, page-type names and traffic-source levels.

Each lookup is a left join on a unique key (or disjoint ranges), so the row count
never changes.  Lookup tables are broadcast only after their row count has been
checked against a bound; beyond the bound the join falls back to a shuffle join
whose skewed keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.functions.text import code_segment, ipv4_unsigned, url_host, url_without_params

# Row bounds under which a lookup side is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000
# The same for a table of hashes alone.
MAX_BROADCAST_HASHES = 4_000_000
# Agent rules compiled into one query plan; more are applied to the distinct agents, so many at a time.
RULES_PER_PLAN = 400
# Address ranges are bucketed by the top 16 bits of the address for the range join.
IP_BUCKET_BITS = 16

FAMILY_COLUMNS = {
    "device": ("vst_device_id", "vst_device_type"),
    "brand": ("vst_device_brand", "vst_device_model"),
    "os": ("vst_os_id", "vst_os_type", "vst_os_version"),
    "browser": ("vst_browser_id", "vst_browser_type", "vst_browser_version"),
}
AGENT_FAMILIES = tuple(FAMILY_COLUMNS)
AGENT_COLUMNS = [column for columns in FAMILY_COLUMNS.values() for column in columns]


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when its row count is within ``max_rows``, else as is."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def enrich_urls(views: DataFrame) -> DataFrame:
    """Add no-params URLs and lower-cased hosts for the page and referrer URLs."""
    staged = views.withColumns(
        {
            "page_url_no_params": url_without_params(F.col("page_url")),
            "refer_url_no_params": url_without_params(F.col("refer_url")),
        }
    )
    return staged.withColumns(
        {
            "page_url_host": url_host(F.col("page_url_no_params")),
            "refer_url_host": url_host(F.col("refer_url_no_params")),
        }
    )


def enrich_tracking_codes(views: DataFrame) -> DataFrame:
    """Split spm_cnt into segments A and B, spm_pre and scm_cnt into A to D."""
    cols = {}
    for code, letters in (("spm_cnt", "ab"), ("spm_pre", "abcd"), ("scm_cnt", "abcd")):
        for n, letter in enumerate(letters, start=1):
            cols[f"{code}_{letter}"] = code_segment(F.col(code), n)
    return views.withColumns(cols)


def load_agent_rules(rules: DataFrame) -> dict[str, list[dict]]:
    """The agent rules by family, ordered by rank.

    The rule table is configuration, written by hand, so the driver can hold it.
    """
    by_family: dict[str, list[dict]] = {}
    for row in rules.orderBy("family", "rank", "rule_id").collect():
        by_family.setdefault(row["family"], []).append(row.asDict())
    return by_family


def _first_match_index(agent: Column, rules: list[dict]) -> Column:
    """1-based index of the first rule whose pattern is found in ``agent``, else NULL."""
    if not rules:
        return F.lit(None).cast("int")
    expr = None
    for i, rule in enumerate(rules, start=1):
        hit = agent.rlike(rule["pattern"])
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr


def _pick(index: Column, rules: list[dict], value_of) -> Column:
    expr = None
    for i, rule in enumerate(rules, start=1):
        value = value_of(rule)
        expr = F.when(index == i, value) if expr is None else expr.when(index == i, value)
    return expr if expr is not None else F.lit(None)


def _group_one(agent: Column, pattern: str) -> Column:
    # An empty group appended after the pattern makes group 1 exist even when the
    # pattern has none; it then captures the empty string, which maps to NULL.
    return F.nullif(F.regexp_extract(agent, f"(?:{pattern})()", 1), F.lit(""))


def enrich_user_agents(views: DataFrame, rules_by_family: dict[str, list[dict]]) -> DataFrame:
    """Classify device, brand, OS and browser by the first matching rule of each family.

    Up to ``RULES_PER_PLAN`` rules are compiled into the plan.  With more, every distinct
    agent is classified once and joined back.
    """
    rules = {family: rules_by_family.get(family, []) for family in AGENT_FAMILIES}
    if sum(map(len, rules.values())) <= RULES_PER_PLAN:
        return _match_agents(views, rules).drop(*(f"_ua_{family}" for family in AGENT_FAMILIES))
    agents = _classified_agents(views.select("vst_user_agent").where("vst_user_agent IS NOT NULL").distinct(), rules)
    return views.join(agents, "vst_user_agent", "left").select(*views.columns, *AGENT_COLUMNS)


def _classified_agents(agents: DataFrame, rules: dict[str, list[dict]]) -> DataFrame:
    """``agents`` with their classes, found with a bounded number of rules at a time, in order of rank."""
    step = RULES_PER_PLAN // len(AGENT_FAMILIES)
    found = agents
    for begin in range(0, max(map(len, rules.values())), step):
        matched = _match_agents(agents, {family: own[begin : begin + step] for family, own in rules.items()})
        packed = [
            F.when(F.col(f"_ua_{family}").isNotNull(), F.struct(*columns)).alias(f"_{family}") for family, columns in FAMILY_COLUMNS.items()
        ]
        matched = matched.select("vst_user_agent", *packed)
        if begin:
            later = matched.select(F.col("vst_user_agent").alias("_agent"), *(F.col(f"_{f}").alias(f"_later_{f}") for f in AGENT_FAMILIES))
            matched = found.join(later, F.col("vst_user_agent") == F.col("_agent")).select(
                "vst_user_agent", *(F.coalesce(f"_{f}", f"_later_{f}").alias(f"_{f}") for f in AGENT_FAMILIES)
            )
        found = matched.checkpoint()
    return found.select("vst_user_agent", *(f"_{family}.{c}" for family, columns in FAMILY_COLUMNS.items() for c in columns))


def _match_agents(views: DataFrame, rules_by_family: dict[str, list[dict]]) -> DataFrame:
    """The classes by compiled rules, and the place of the rule that matched in ``_ua_<family>``."""
    agent = F.col("vst_user_agent")
    idx_cols = {
        f"_ua_{family}": _first_match_index(agent, rules_by_family.get(family, []))
        for family in AGENT_FAMILIES
    }
    staged = views.withColumns(idx_cols)
    device = rules_by_family.get("device", [])
    brand = rules_by_family.get("brand", [])
    os_rules = rules_by_family.get("os", [])
    browser = rules_by_family.get("browser", [])
    d, b, o, w = (F.col(f"_ua_{f}") for f in AGENT_FAMILIES)
    return staged.withColumns(
        {
            "vst_device_id": _pick(d, device, lambda r: F.lit(r["out_id"])).cast("int"),
            "vst_device_type": _pick(d, device, lambda r: F.lit(r["out_type"])).cast("string"),
            "vst_device_brand": _pick(b, brand, lambda r: F.lit(r["out_brand"])).cast("string"),
            "vst_device_model": _pick(b, brand, lambda r: _group_one(agent, r["pattern"])).cast("string"),
            "vst_os_id": _pick(o, os_rules, lambda r: F.lit(r["out_id"])).cast("int"),
            "vst_os_type": _pick(o, os_rules, lambda r: F.lit(r["out_type"])).cast("string"),
            "vst_os_version": _pick(o, os_rules, lambda r: _group_one(agent, r["pattern"])).cast("string"),
            "vst_browser_id": _pick(w, browser, lambda r: F.lit(r["out_id"])).cast("int"),
            "vst_browser_type": _pick(w, browser, lambda r: F.lit(r["out_type"])).cast("string"),
            "vst_browser_version": _pick(w, browser, lambda r: _group_one(agent, r["pattern"])).cast(
                "string"
            ),
        }
    )


def crawler_flag(agent: Column, rules_by_family: dict[str, list[dict]]) -> Column:
    """1 when any crawler-family pattern is found in the agent, else 0 (also for NULL or empty)."""
    hit = F.lit(False)
    for rule in rules_by_family.get("crawler", []):
        hit = hit | agent.rlike(rule["pattern"])
    usable = agent.isNotNull() & (agent != "")
    return F.when(usable & F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def enrich_crawler_flag(views: DataFrame, rules_by_family: dict[str, list[dict]]) -> DataFrame:
    return views.withColumn("is_crawler", crawler_flag(F.col("vst_user_agent"), rules_by_family))


def ip_range_buckets(ip_ranges: DataFrame) -> DataFrame:
    """Address ranges exploded to one row per 2^16-address bucket they touch.

    Because ranges are disjoint, the exploded table has at most
    ``ranges + 65,536`` rows whatever the range widths, which is the size bound
    that makes it safe to broadcast.
    """
    shift = IP_BUCKET_BITS
    return ip_ranges.select(
        F.explode(
            F.sequence(F.shiftright("ip_from", shift), F.shiftright("ip_to", shift))
        ).alias("_ip_bucket"),
        F.col("ip_from").alias("_ip_from"),
        F.col("ip_to").alias("_ip_to"),
        F.col("country_id").cast("int").alias("vst_country_id"),
        F.col("province_id").cast("int").alias("vst_province_id"),
        F.col("city_id").cast("int").alias("vst_city_id"),
    )


def enrich_geo(views: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Country, province and city ids of the visitor address through the range table."""
    return join_geo(views, checked_broadcast(ip_range_buckets(ip_ranges)))


def join_geo(views: DataFrame, buckets: DataFrame) -> DataFrame:
    """:func:`enrich_geo` with the ranges already in ``ip_range_buckets``."""
    keyed = views.withColumn("_ip_u", ipv4_unsigned(F.col("vst_ip"))).withColumn(
        "_ip_bucket", F.shiftright("_ip_u", IP_BUCKET_BITS)
    )
    cond = (
        (keyed["_ip_bucket"] == buckets["_ip_bucket"])
        & (keyed["_ip_u"] >= buckets["_ip_from"])
        & (keyed["_ip_u"] <= buckets["_ip_to"])
    )
    joined = keyed.join(buckets, cond, "left")
    return joined.drop("_ip_u", "_ip_from", "_ip_to", keyed["_ip_bucket"], buckets["_ip_bucket"])


def page_type_names(page_types: DataFrame) -> DataFrame:
    """One row per (type id, subtype id) pair."""
    return page_types.select(
        F.col("page_type_id").alias("_pt_id"),
        F.col("page_sub_type_id").alias("_pst_id"),
        "page_type",
        "page_sub_type",
    ).dropDuplicates(["_pt_id", "_pst_id"])


def enrich_page_types(views: DataFrame, page_types: DataFrame) -> DataFrame:
    """Page type and subtype names for the (type id, subtype id) pair."""
    return join_page_types(views, checked_broadcast(page_type_names(page_types)))


def join_page_types(views: DataFrame, names: DataFrame) -> DataFrame:
    """:func:`enrich_page_types` with the table already in ``page_type_names``."""
    cond = (F.col("page_type_id") == F.col("_pt_id")) & (F.col("page_sub_type_id") == F.col("_pst_id"))
    return views.join(names, cond, "left").drop("_pt_id", "_pst_id")


def source_levels(sources: DataFrame) -> DataFrame:
    """One row per source id."""
    return sources.select(
        F.col("source_id").alias("_src_id"),
        "source_first_id",
        "source_second_id",
        "source_third_id",
        "source_fourth_id",
    ).dropDuplicates(["_src_id"])


def enrich_source_levels(views: DataFrame, sources: DataFrame) -> DataFrame:
    """The four traffic-source hierarchy levels of the exact source id."""
    return join_source_levels(views, checked_broadcast(source_levels(sources)))


def join_source_levels(views: DataFrame, levels: DataFrame) -> DataFrame:
    """:func:`enrich_source_levels` with the table already in ``source_levels``."""
    return views.join(levels, F.col("source_id") == F.col("_src_id"), "left").drop("_src_id")
