"""Reports over de-duplicated page views: abnormal traffic by segment, day, host,
region, rule, device, tracking module, traffic source and referrer.

Every report starts from the page views that de-duplication keeps (one row per
page view, earliest delivery) and ends in one grouped aggregate, so each is one
shuffle on its grouping keys with a partial aggregate in front of it.  Distinct
cookie counts are planned by Catalyst as a two-level aggregate, which collapses a
hot cookie to one row per group before the second shuffle.  Ranked reports filter
``row_number() <= k``, which Spark turns into a per-partition group limit before
the shuffle, so no day's full cookie or page list ever sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlens.functions.text import epoch_seconds_to_date, timestamp_to_date
from pvlens.operators import enrich
from pvlens.operators.dedupe import dedupe_page_views
from pvlens.operators.scoring import segment_score
from pvlens.plans.inputs import (
    DEFAULT_AS_OF,
    agent_rules,
    feature_rows,
    load_model_set,
    parsed_lines,
    segment_of,
)
from pvlens.sources.tables import read_table

FLAGGED = 1.0


def deduped_views(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Page views kept by de-duplication with ``columns`` of their parsed line."""
    wanted = list(dict.fromkeys(["page_pv_id", "timestamp", "partition", "offset", *columns]))
    return dedupe_page_views(parsed_lines(spark, tables_dir).select(*wanted))


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page view (earliest delivery) with the number of copies delivered."""
    views = deduped_views(spark, tables_dir, ["vst_cookie"])
    return views.select("partition", "offset", "timestamp", "page_pv_id", "vst_cookie", "n_copies")


def _flagged(col: str = "is_abnormal") -> Column:
    return F.coalesce(F.col(col) == FLAGGED, F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def _event_day() -> Column:
    return epoch_seconds_to_date(F.col("log_time"))


def _broker_day() -> Column:
    return timestamp_to_date(F.col("timestamp"))


def _distinct_cookies() -> Column:
    return F.countDistinct("vst_cookie")


def _scored_views(spark: SparkSession, tables_dir: str, as_of, columns: list[str]) -> DataFrame:
    """De-duplicated views with the segment forest score as ``score``."""
    wap, pc = load_model_set(spark, tables_dir, as_of).require_forests()
    feature_inputs = [
        "vst_ip", "vst_user_agent", "vst_device_resolution", "page_type_id", "source_id",
        "is_new_user", "is_abnormal", "business",
    ]
    views = deduped_views(spark, tables_dir, [*feature_inputs, *columns])
    rows = feature_rows(spark, tables_dir, parsed=views)
    return rows.withColumn("score", segment_score(F.col("business"), wap, pc))


def abnormal_share_by_business(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per cleaned segment: views, upstream-flagged views and forest-scored abnormal views."""
    rows = _scored_views(spark, tables_dir, as_of, [])
    out = rows.groupBy(segment_of(F.col("business")).alias("segment")).agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(_flagged()).alias("n_flagged"),
        _count_if(F.col("score") == FLAGGED).alias("n_scored"),
    )
    return out.withColumns(
        {"flagged_share": _share("n_flagged", "n_views"), "scored_share": _share("n_scored", "n_views")}
    )


def _with_previous_day(daily: DataFrame, keys: list[str], value: str, prev_name: str) -> DataFrame:
    """Attach ``value`` of the same keys on the previous calendar day (NULL when absent).

    ``daily`` is an aggregate (one row per key and day, so a few rows per key);
    the previous row by day is taken with ``lag`` and kept only when it is the
    day before, so a missing day gives NULL rather than an older day.
    """
    order = Window.partitionBy(*keys).orderBy("day")
    prev_day = F.lag("day").over(order)
    prev_value = F.lag(value).over(order)
    return daily.withColumn(prev_name, F.when(prev_day == F.date_sub(F.col("day"), 1), prev_value))


def abnormal_by_day_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flagged views and share per segment, with the change from the previous day."""
    views = deduped_views(spark, tables_dir, ["log_time", "business", "is_abnormal"])
    daily = (
        views.select(_event_day().alias("day"), segment_of(F.col("business")).alias("segment"), "is_abnormal")
        .filter(F.col("day").isNotNull())
        .groupBy("day", "segment")
        .agg(F.count(F.lit(1)).alias("n_views"), _count_if(_flagged()).alias("n_flagged"))
        .withColumn("flagged_share", _share("n_flagged", "n_views"))
    )
    joined = _with_previous_day(daily, ["segment"], "flagged_share", "_prev")
    return joined.select(
        "day", "segment", "n_views", "n_flagged", "flagged_share",
        (F.col("flagged_share") - F.col("_prev")).alias("share_change"),
    )


def abnormal_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, flagged views and distinct cookies per lower-cased page host."""
    views = enrich.enrich_urls(deduped_views(spark, tables_dir, ["page_url", "refer_url", "is_abnormal", "vst_cookie"]))
    out = views.groupBy(F.col("page_url_host").alias("host")).agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(_flagged()).alias("n_flagged"),
        _distinct_cookies().alias("n_cookies"),
    )
    return out.select("host", "n_views", "n_flagged", _share("n_flagged", "n_views").alias("flagged_share"),
                      "n_cookies")


def _top_k(grouped: DataFrame, part: str, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    ranked = grouped.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k)


def top_abnormal_cookies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per event day, the ``k`` cookies with the most flagged views."""
    views = deduped_views(spark, tables_dir, ["log_time", "vst_cookie", "is_abnormal"])
    per_cookie = (
        views.select(_event_day().alias("day"), "vst_cookie", "is_abnormal")
        .filter(F.col("day").isNotNull() & F.col("vst_cookie").isNotNull())
        .groupBy("day", "vst_cookie")
        .agg(_count_if(_flagged()).alias("n_flagged"), F.count(F.lit(1)).alias("n_views"))
        .filter(F.col("n_flagged") > 0)
    )
    top = _top_k(per_cookie, "day", [F.col("n_flagged").desc(), F.col("vst_cookie").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "vst_cookie", "n_flagged", "n_views")


def abnormal_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, flagged views and distinct cookies per (country, province) of the visitor address."""
    views = deduped_views(spark, tables_dir, ["vst_ip", "is_abnormal", "vst_cookie"])
    located = enrich.enrich_geo(views, read_table(spark, tables_dir, "ip_ranges"))
    return located.groupBy("vst_country_id", "vst_province_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(_flagged()).alias("n_flagged"),
        _distinct_cookies().alias("n_cookies"),
    )


def abnormal_rule_breakdown(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (upstream rule, segment): views, flagged, forest-scored abnormal, and both."""
    rows = _scored_views(spark, tables_dir, as_of, ["abnormal_rule"])
    scored = F.coalesce(F.col("score") == FLAGGED, F.lit(False))
    return rows.groupBy("abnormal_rule", segment_of(F.col("business")).alias("segment")).agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(_flagged()).alias("n_flagged"),
        _count_if(scored).alias("n_scored"),
        _count_if(scored & _flagged()).alias("n_both"),
    )


def device_browser_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, cookies and view share per (device type, browser type) pair."""
    views = deduped_views(spark, tables_dir, ["vst_user_agent", "vst_cookie"])
    classified = enrich.enrich_user_agents(views, agent_rules(spark, tables_dir))
    per_pair = classified.groupBy("vst_device_type", "vst_browser_type").agg(
        F.count(F.lit(1)).alias("n_views"), _distinct_cookies().alias("n_cookies")
    )
    # The grouped result has one row per type pair the rules can name, so the
    # total is taken over that small result, not over the page views.
    total = F.sum("n_views").over(Window.partitionBy())
    return per_pair.withColumn("view_share", F.col("n_views") / total)


def tracking_code_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and cookies per (previous module B, current module B), with each origin's out-share."""
    views = enrich.enrich_tracking_codes(deduped_views(spark, tables_dir, ["spm_cnt", "spm_pre", "scm_cnt", "vst_cookie"]))
    flows = (
        views.select(F.col("spm_pre_b").alias("from_b"), F.col("spm_cnt_b").alias("to_b"), "vst_cookie")
        .filter(F.col("from_b").isNotNull() & F.col("to_b").isNotNull())
        .groupBy("from_b", "to_b")
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_cookies().alias("n_cookies"))
    )
    out_total = F.sum("n_views").over(Window.partitionBy("from_b"))
    return flows.withColumn("out_share", F.col("n_views") / out_total)


def source_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and flagged views at every level of the source hierarchy, with a grand total."""
    views = deduped_views(spark, tables_dir, ["source_id", "is_abnormal"])
    levels = enrich.enrich_source_levels(views, read_table(spark, tables_dir, "traffic_sources"))
    rolled = levels.rollup("source_first_id", "source_second_id", "source_third_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(_flagged()).alias("n_flagged"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per rolled-up column; the level is the number of kept ids.
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "source_first_id", "source_second_id", "source_third_id",
        "n_views", "n_flagged",
    )


def referrer_host_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted referrer-host to page-host edges with distinct cookies and a self-loop flag."""
    views = enrich.enrich_urls(deduped_views(spark, tables_dir, ["page_url", "refer_url", "vst_cookie"]))
    edges = (
        views.select(F.col("refer_url_host").alias("from_host"), F.col("page_url_host").alias("to_host"),
                     "vst_cookie")
        .filter(F.col("from_host").isNotNull() & F.col("to_host").isNotNull())
        .groupBy("from_host", "to_host")
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_cookies().alias("n_cookies"))
    )
    return edges.withColumn("self", F.col("from_host") == F.col("to_host"))


LATE_BANDS = [(0, "on_time"), (60, "minutes"), (3600, "hours"), (86400, "days")]


def _lag_seconds() -> Column:
    broker_seconds = F.floor(F.unix_micros(F.col("timestamp")) / 1_000_000).cast("bigint")
    return broker_seconds - F.col("log_time")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per broker day and lateness band, with the largest lag seen."""
    views = deduped_views(spark, tables_dir, ["log_time"])
    lag = F.col("lag_s")
    band = F.when(lag.isNull(), F.lit("unknown")).when(lag < 0, F.lit("ahead"))
    for (low, name), (high, _) in zip(LATE_BANDS, LATE_BANDS[1:] + [(None, None)]):
        cond = lag >= low if high is None else (lag >= low) & (lag < high)
        band = band.when(cond, F.lit(name))
    rows = views.select(_broker_day().alias("day"), _lag_seconds().alias("lag_s"))
    return rows.groupBy("day", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_views"), F.max("lag_s").alias("max_lag_s")
    )


def distinct_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact views and a HyperLogLog++ estimate of distinct cookies.

    ``rsd`` 0.01 keeps the estimate well inside a 5% relative error; each group's
    sketch is a few kilobytes whatever the traffic.
    """
    views = deduped_views(spark, tables_dir, ["log_time", "vst_cookie"])
    rows = views.select(_event_day().alias("day"), "vst_cookie").filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.approx_count_distinct("vst_cookie", rsd).cast("double").alias("approx_visitors"),
    )


QUANTILES = [0.5, 0.9, 0.99]
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day: views, the largest lag and approximate lag percentiles."""
    views = deduped_views(spark, tables_dir, ["log_time"])
    rows = views.filter(F.col("log_time").isNotNull()).select(
        _broker_day().alias("day"), _lag_seconds().alias("lag_s")
    )
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_views"), F.max("lag_s").alias("max_lag_s"),
        F.percentile_approx("lag_s", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "day", "n_views", "max_lag_s",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def views_per_cookie_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: cookies, the most views of one cookie and approximate percentiles."""
    views = deduped_views(spark, tables_dir, ["log_time", "vst_cookie"])
    per_cookie = (
        views.select(_event_day().alias("day"), "vst_cookie")
        .filter(F.col("day").isNotNull() & F.col("vst_cookie").isNotNull())
        .groupBy("day", "vst_cookie")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_cookie.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_cookies"), F.max("n").alias("max_views"),
        F.percentile_approx("n", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "day", "n_cookies", "max_views",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def new_user_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: distinct cookies and those marked new on at least one view."""
    views = deduped_views(spark, tables_dir, ["log_time", "vst_cookie", "is_new_user"])
    per_cookie = (
        views.select(_event_day().alias("day"), "vst_cookie", "is_new_user")
        .filter(F.col("day").isNotNull() & F.col("vst_cookie").isNotNull())
        .groupBy("day", "vst_cookie")
        .agg(F.max(F.coalesce(F.col("is_new_user") == 1, F.lit(False))).alias("_new"))
    )
    agg = per_cookie.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_cookies"), _count_if(F.col("_new")).alias("n_new_cookies")
    )
    return agg.withColumn("new_share", _share("n_new_cookies", "n_cookies"))


def crawler_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day: crawler views, flagged views, and the crawlers' part of the flagged."""
    views = deduped_views(spark, tables_dir, ["vst_user_agent", "is_abnormal"])
    flagged = enrich.enrich_crawler_flag(views, agent_rules(spark, tables_dir))
    crawler = F.col("is_crawler") == 1
    agg = flagged.groupBy(_broker_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_views"),
        _count_if(crawler).alias("n_crawler"),
        _count_if(_flagged()).alias("n_flagged"),
        _count_if(crawler & _flagged()).alias("n_crawler_flagged"),
    )
    return agg.withColumns(
        {
            "crawler_share": _share("n_crawler", "n_views"),
            "crawler_share_of_flagged": _share("n_crawler_flagged", "n_flagged"),
        }
    )


def top_pages_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per event day, the ``k`` most viewed pages by URL without query."""
    views = enrich.enrich_urls(deduped_views(spark, tables_dir, ["log_time", "page_url", "refer_url", "vst_cookie"]))
    per_page = (
        views.select(_event_day().alias("day"), F.col("page_url_no_params").alias("page"), "vst_cookie")
        .filter(F.col("day").isNotNull() & F.col("page").isNotNull())
        .groupBy("day", "page")
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_cookies().alias("n_cookies"))
    )
    top = _top_k(per_page, "day", [F.col("n_views").desc(), F.col("page").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "page", "n_views", "n_cookies")


def _flagged_agents(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Flagged de-duplicated views with ``is_crawler`` and whether the agent is usable."""
    views = deduped_views(spark, tables_dir, ["vst_user_agent", "is_abnormal", "business", *columns])
    flagged = views.filter(_flagged())
    rows = enrich.enrich_crawler_flag(flagged, agent_rules(spark, tables_dir))
    agent = F.col("vst_user_agent")
    return rows.withColumns(
        {
            "segment": segment_of(F.col("business")),
            "_has_agent": agent.isNotNull() & (agent != ""),
        }
    )


def crawler_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (upstream rule, segment): flagged views, and how many of them no crawler rule explains.

    A flagged view whose agent is present but matches no crawler pattern is
    ``uncovered``: the upstream flag saw something the agent table does not
    name.  A high uncovered share points at crawler rules the table lacks.
    """
    rows = _flagged_agents(spark, tables_dir, ["abnormal_rule"])
    crawler = F.col("is_crawler") == 1
    uncovered = F.col("_has_agent") & ~crawler
    agg = rows.groupBy("abnormal_rule", "segment").agg(
        F.count(F.lit(1)).alias("n_flagged"),
        _count_if(crawler).alias("n_crawler"),
        _count_if(~F.col("_has_agent")).alias("n_no_agent"),
        _count_if(uncovered).alias("n_uncovered"),
        F.countDistinct(F.when(uncovered, F.col("vst_user_agent"))).alias("n_uncovered_agents"),
    )
    return agg.withColumn("uncovered_share", _share("n_uncovered", "n_flagged"))


def top_uncovered_flagged_agents(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per segment, the ``k`` agents with the most flagged views that match no crawler rule."""
    rows = _flagged_agents(spark, tables_dir, ["vst_cookie"])
    per_agent = (
        rows.filter(F.col("_has_agent") & (F.col("is_crawler") == 0))
        .groupBy("segment", "vst_user_agent")
        .agg(F.count(F.lit(1)).alias("n_flagged"), _distinct_cookies().alias("n_cookies"))
    )
    top = _top_k(per_agent, "segment", [F.col("n_flagged").desc(), F.col("vst_user_agent").asc()], k)
    return top.select("segment", F.col("rank").cast("int"), "vst_user_agent", "n_flagged", "n_cookies")
