"""Visitor behaviour, feature health and model-quality reports.

Sessions and bursts are computed from de-duplicated page views; feature and
model reports from every parsed line (duplicates counted, as the jobs score
them).  Per-cookie work never puts one cookie's whole history in one task:
sessions are cut inside half-hour buckets with the neighbouring bucket's last
view as the boundary, and bursts count per-minute partial sums first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlens.functions.features import IP_SCALE, SENTINEL
from pvlens.functions.text import epoch_seconds_to_date, timestamp_to_date
from pvlens.operators import graphs
from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.operators.scoring import segment_score, tree_score_expression
from pvlens.plans.inputs import DEFAULT_AS_OF, feature_rows, load_model_set, page_views, parsed_lines, segment_of
from pvlens.plans.reports import _with_previous_day, deduped_views
from pvlens.schemas import FEATURE_SLOTS
from pvlens.session import checkpoint_root
from pvlens.sources.tables import read_messages

SESSION_GAP_S = 1800
# Half-hour buckets: a view's predecessor within the gap lies in its own bucket or the one before.
SESSION_BUCKET_S = SESSION_GAP_S
BURST_WINDOW_S = 300
BURST_STEP_S = 60
IP_SENTINEL = SENTINEL / IP_SCALE


def _timed(views):
    return views.filter(F.col("vst_cookie").isNotNull() & F.col("log_time").isNotNull())


def _timed_views(spark, tables_dir, columns):
    return _timed(deduped_views(spark, tables_dir, ["vst_cookie", "log_time", *columns]))


def _timed_views_of_both(spark, tables_dir, columns):
    """Timed page views over both stored topic segments, de-duplicated together."""
    first, following = (parse_messages(read_messages(spark, tables_dir, name)) for name in ("pv_messages", "pv_messages_next"))
    return _timed(page_views(drop_unparsed(first.unionByName(following)), ["vst_cookie", "log_time", *columns]))


def _session_views(views: DataFrame, gap_s: int, columns: list[str]) -> DataFrame:
    """Every timed view with ``t`` (its event second) and ``_session`` (its session's start second)."""
    if gap_s > SESSION_BUCKET_S:
        raise ValueError("the gap may not exceed the bucket width")
    # Materialised once (narrow, in the shared checkpoint folder): every branch
    # below reads it instead of re-parsing and re-de-duplicating the messages.
    checkpoint_root(views.sparkSession)
    views = views.select(
        "vst_cookie", F.col("log_time").alias("t"), *columns,
        F.floor(F.col("log_time") / SESSION_BUCKET_S).alias("k"),
    ).checkpoint()
    # Sessions depend on the seconds alone: a crawler's many views in one second are one row here.
    seconds = views.select("vst_cookie", "k", "t").distinct()
    in_bucket = Window.partitionBy("vst_cookie", "k").orderBy("t")
    bucket_last = seconds.groupBy("vst_cookie", "k").agg(F.max("t").alias("_prev_bucket_t"))
    prev_bucket = bucket_last.select("vst_cookie", (F.col("k") + 1).alias("k"), "_prev_bucket_t")
    flagged = (
        seconds.withColumn("_prev_t", F.lag("t").over(in_bucket))
        .join(prev_bucket, ["vst_cookie", "k"], "left")
        .withColumn("_prev", F.coalesce("_prev_t", "_prev_bucket_t"))
        .withColumn("_start", F.col("_prev").isNull() | (F.col("t") - F.col("_prev") > gap_s))
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_start_in_bucket", F.max(F.when(F.col("_start"), F.col("t"))).over(running))
    # The last session start of each bucket, carried to the buckets after it.
    last_start = flagged.groupBy("vst_cookie", "k").agg(F.max(F.when(F.col("_start"), F.col("t"))).alias("_ls"))
    earlier = Window.partitionBy("vst_cookie").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.withColumn("_carried", F.max("_ls").over(earlier)).select("vst_cookie", "k", "_carried")
    sessions = flagged.join(carried, ["vst_cookie", "k"], "left").select(
        "vst_cookie", "t", F.coalesce("_start_in_bucket", "_carried").alias("_session")
    )
    return views.join(sessions, ["vst_cookie", "t"])


def cookie_sessions(spark: SparkSession, tables_dir: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per cookie session: views more than ``gap_s`` seconds apart start a new one."""
    sessions = _session_views(_timed_views(spark, tables_dir, ["page_url"]), gap_s, ["page_url"])
    out = sessions.groupBy("vst_cookie", "_session").agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"),
        F.count(F.lit(1)).alias("n_views"), F.countDistinct("page_url").alias("n_pages"),
    )
    return out.select(
        "vst_cookie",
        F.timestamp_seconds("_first").alias("session_start"),
        F.timestamp_seconds("_last").alias("session_end"),
        "n_views", "n_pages",
        (F.col("_last") - F.col("_first")).cast("bigint").alias("duration_s"),
    )


def session_length_by_segment(spark: SparkSession, tables_dir: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """How long sessions last and how many views they hold, per traffic segment and upstream flag.

    Reads both stored topic segments, as a session may span them.  A session belongs to
    the segment of most of its views (ties: the first by name) and is flagged if any view
    is.  Scripted traffic that the flag misses shows as many one-view sessions, or long
    ones with many views, among the unflagged.  Percentiles are exact values that occur,
    over sessions of two views or more.
    """
    views = _session_views(_timed_views_of_both(spark, tables_dir, ["is_abnormal", "business"]), gap_s, ["is_abnormal", "business"])
    sessions = (
        views.groupBy("vst_cookie", "_session", segment_of(F.col("business")).alias("segment"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
             F.max(F.coalesce(F.col("is_abnormal") == 1.0, F.lit(False))).alias("flagged"))
        .groupBy("vst_cookie", "_session")
        .agg(F.min(F.struct(-F.col("n"), "segment"))["segment"].alias("segment"), F.max("flagged").alias("flagged"),
             F.sum("n").alias("views"), (F.max("last") - F.min("first")).cast("bigint").alias("dur"))
    )
    several = F.col("views") > 1
    measures = [
        F.expr(f"percentile_disc({q / 100}) WITHIN GROUP (ORDER BY CASE WHEN views > 1 THEN {c} END)").cast("bigint").alias(f"{c}_p{q}")
        for c in ("dur", "views") for q in (50, 90, 99)
    ]
    measures[3:3] = [F.max(F.when(several, F.col("dur"))).alias("dur_max")]
    return sessions.groupBy("segment", "flagged").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count(F.when(~several, 1)).alias("n_single"), *measures,
        F.max(F.when(several, F.col("views"))).alias("views_max"),
    )


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on each day, how many have a view again on each later day.

    A visitor's first day is that of the earliest event time, even if the view arrived late.
    """
    day = epoch_seconds_to_date(F.col("log_time"))
    days = _timed_views_of_both(spark, tables_dir, []).select("vst_cookie", day.alias("day")).distinct()
    first = days.groupBy("vst_cookie").agg(F.min("day").alias("cohort_day"))
    returned = days.join(first, "vst_cookie").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("n_returned"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("n_returned"))).over(Window.partitionBy("cohort_day"))
    return returned.select("cohort_day", "days_later", cohort.alias("n_cohort"), "n_returned", (F.col("n_returned") / cohort).alias("share"))


def cookie_burst_windows(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """(cookie, five-minute window starting on a whole minute) pairs with at least ``threshold`` views."""
    views = _timed_views(spark, tables_dir, [])
    per_minute = views.groupBy(
        "vst_cookie", (F.floor(F.col("log_time") / BURST_STEP_S) * BURST_STEP_S).alias("minute")
    ).agg(F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.lit(i * BURST_STEP_S) for i in range(BURST_WINDOW_S // BURST_STEP_S)])
    spread = per_minute.select("vst_cookie", "minute", F.explode(offsets).alias("_back"), "n").select(
        "vst_cookie", (F.col("minute") - F.col("_back")).alias("start"), "n"
    )
    windows = spread.groupBy("vst_cookie", "start").agg(F.sum("n").alias("n_views")).filter(
        F.col("n_views") >= threshold
    )
    return windows.select(
        "vst_cookie",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + BURST_WINDOW_S).alias("window_end"),
        F.col("n_views").cast("bigint"),
    )


def refer_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view's referrer-chain root and depth; NULL for chains that loop."""
    views = deduped_views(spark, tables_dir, ["refer_pv_id"]).filter(F.col("page_pv_id").isNotNull())
    return graphs.chain_roots(views.select("page_pv_id", "refer_pv_id"))


def cookie_user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookies grouped by shared logged-in user ids, directly or through other cookies."""
    links = parsed_lines(spark, tables_dir).filter(
        F.col("vst_cookie").isNotNull() & F.col("vst_user_id").isNotNull()
    )
    return graphs.cookie_user_components(links)


def _slot_values(rows: DataFrame, keys: list[Column]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(s).alias("value")) for i, s in enumerate(FEATURE_SLOTS)])
    return rows.select(*keys, F.inline(pairs))


def _is_sentinel() -> Column:
    return F.when(F.col("slot") == 0, F.col("value") == F.lit(IP_SENTINEL)).otherwise(
        F.col("value") == F.lit(SENTINEL)
    )


def feature_stats_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw business and slot: rows, sentinels, and min, max and mean of the other values."""
    values = _slot_values(feature_rows(spark, tables_dir), [F.col("business")])
    real = F.when(~_is_sentinel(), F.col("value"))
    return values.groupBy("business", "slot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_is_sentinel(), 1)).alias("n_sentinel"),
        F.min(real).alias("min_value"), F.max(real).alias("max_value"), F.avg(real).alias("mean_value"),
    )


def feature_sentinel_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day and slot: sentinel share and its change from the day before."""
    values = _slot_values(feature_rows(spark, tables_dir), [timestamp_to_date(F.col("timestamp")).alias("day")])
    daily = values.groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(_is_sentinel(), 1)).alias("n_sentinel")
    ).withColumn("sentinel_share", F.col("n_sentinel") / F.col("n_rows"))
    return _with_previous_day(daily, ["slot"], "sentinel_share", "prev_share").withColumn(
        "delta", F.col("sentinel_share") - F.col("prev_share")
    ).select("day", "slot", "n_rows", "n_sentinel", "sentinel_share", "prev_share", "delta")


def _both_scores(spark, tables_dir, as_of):
    models = load_model_set(spark, tables_dir, as_of)
    wap, pc = models.require_forests()
    tree = models.require_tree()
    rows = feature_rows(spark, tables_dir)
    return rows.withColumns(
        {"tree_score": tree_score_expression(tree), "forest_score": segment_score(F.col("business"), wap, pc)}
    )


def tree_forest_disagreement(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per segment and broker day: how often the audit tree and the segment forest disagree."""
    rows = _both_scores(spark, tables_dir, as_of).filter(F.col("business").isin("wap", "pc"))
    out = rows.groupBy("business", timestamp_to_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("tree_score") == 1.0, 1)).alias("n_tree_1"),
        F.count(F.when(F.col("forest_score") == 1.0, 1)).alias("n_forest_1"),
        F.count(F.when(F.col("tree_score") != F.col("forest_score"), 1)).alias("n_disagree"),
    )
    return out.withColumn("disagree_share", F.col("n_disagree") / F.col("n_rows"))


def score_vs_incoming_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confusion counts, precision and recall of the segment scores against the upstream flag."""
    wap, pc = load_model_set(spark, tables_dir, as_of).require_forests()
    rows = feature_rows(spark, tables_dir).withColumn("score", segment_score(F.col("business"), wap, pc))
    segment = F.when(F.col("business").isin("wap", "pc"), F.col("business")).otherwise(F.lit("other"))
    label, score = F.col("is_abnormal"), F.col("score")
    labelled = label.isin(0.0, 1.0)

    def cell(s, l):
        return F.count(F.when(labelled & (score == s) & (label == l), 1))

    out = rows.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.coalesce(labelled, F.lit(False)), 1)).alias("n_unlabelled"),
        cell(1.0, 1.0).alias("tp"), cell(1.0, 0.0).alias("fp"), cell(0.0, 1.0).alias("fn"), cell(0.0, 0.0).alias("tn"),
    )
    return out.withColumns({
        "precision": F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))),
        "recall": F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))),
    })
