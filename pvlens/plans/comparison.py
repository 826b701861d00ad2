"""Named jobs that score page views with several saved forests at once, to compare, explain or date them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlens.functions.text import timestamp_to_date
from pvlens.operators.enrich import enrich_user_agents
from pvlens.operators.ensembles import explanation, load_ensembles, scores
from pvlens.operators.features import with_slots
from pvlens.plans.inputs import DEFAULT_AS_OF, agent_rules, feature_rows, page_views, parsed_lines
from pvlens.schemas import FEATURE_SLOTS
from pvlens.sources import models as store
from pvlens.sources.tables import read_model_tables

FORESTS = {"wap": store.WAP_FOREST, "pc": store.PC_FOREST}
#: What features and labels are made of.
SCORED_COLUMNS = [
    "business", "is_abnormal", "vst_user_agent", "vst_ip", "vst_device_resolution", "page_type_id", "source_id", "is_new_user",
]


def rank_saved_forests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable forest's hits and misses against the upstream flag, over its segment's whole history, best first."""
    meta, nodes = read_model_tables(spark, tables_dir)
    paths = [p for p in store.all_loadable_paths(meta, nodes) if p.endswith(f"/{store.FOREST_NAME}")]
    models = load_ensembles(meta, nodes, paths)
    named = [(i, path, path.split("/")[1], path.split("/")[0]) for path, i in models.number.items()]
    forests = spark.createDataFrame(named, "model INT, model_path STRING, segment STRING, model_date STRING")

    views = page_views(parsed_lines(spark, tables_dir), SCORED_COLUMNS).where(F.col("is_abnormal").isin(0.0, 1.0))
    own = F.broadcast(forests.groupBy(F.col("segment").alias("business")).agg(F.sort_array(F.collect_list("model")).alias("models")))
    rows = with_slots(enrich_user_agents(views, agent_rules(spark, tables_dir)).join(own, "business"))
    scored = rows.select("is_abnormal", "models", scores(spark, models, F.col("models")).alias("scores"))
    each = scored.select("is_abnormal", F.explode(F.arrays_zip("models", "scores")).alias("s")).select("is_abnormal", F.col("s.models").alias("model"), F.col("s.scores").alias("score"))
    flagged, hit = F.col("is_abnormal") == 1.0, F.col("score") == 1.0
    counts = each.groupBy("model").agg(
        F.count_if(hit & flagged).alias("tp"), F.count_if(hit & ~flagged).alias("fp"), F.count_if(~hit & flagged).alias("fn"), F.count_if(~hit & ~flagged).alias("tn")
    )
    ranked = forests.join(counts, "model", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    wrong = F.col("fp") + F.col("fn")
    ranked = ranked.withColumn("f1", F.when(F.col("tp") + wrong > 0, 2 * F.col("tp") / (2 * F.col("tp") + wrong)))
    best_first = Window.partitionBy("segment").orderBy(F.desc_nulls_last("f1"), F.desc("model_date"))
    return ranked.withColumn("rank", F.row_number().over(best_first)).drop("model")


def explain_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each scored view's forest score, and how far every feature slot moved it towards abnormal or away.

    ``base`` plus ``c0`` to ``c7`` is the mean probability of abnormal traffic in the leaves reached.
    """
    meta, nodes = read_model_tables(spark, tables_dir)
    chosen = store.chosen_paths(spark, meta, nodes, as_of, kinds=list(FORESTS.values()))
    missing = [kind for kind, path in chosen.items() if path is None]
    if missing:
        raise RuntimeError(f"no loadable model for {', '.join(missing)} at {as_of}")
    models = load_ensembles(meta, nodes, list(chosen.values()))
    number = F.when(F.col("business") == "wap", models.number[chosen[FORESTS["wap"]]]).otherwise(models.number[chosen[FORESTS["pc"]]])
    rows = feature_rows(spark, tables_dir).where(F.col("business").isin(*FORESTS)).withColumn("model", number)
    found = rows.select(
        "partition", "offset", "business", F.get(scores(spark, models, F.array("model")), F.lit(0)).alias("is_abnormal"),
        explanation(spark, models, F.col("model")).alias("why"),
    )
    return found.select("partition", "offset", "business", "is_abnormal", "why.base", *(f"why.c{i}" for i in range(len(FEATURE_SLOTS))))


def daily_forests(rows: DataFrame, meta: DataFrame, nodes: DataFrame, days_ahead: tuple[int, ...] = (0,)) -> dict[tuple, tuple]:
    """By ``day`` and ``business`` of ``rows``, the paths of the segment's forests for that day and days after it; None without one."""
    loadable = store.all_loadable_paths(meta, nodes)
    days = rows.where(F.col("business").isin(*FORESTS)).select("day", "business").distinct()
    picks = {}
    for row in days.collect():
        kind = FORESTS[row["business"]]
        picks[row["day"], row["business"]] = tuple(store.pick_paths(loadable, row["day"] + dt.timedelta(days=n), kinds=[kind])[kind] for n in days_ahead)
    return picks


def with_daily_scores(spark: SparkSession, rows: DataFrame, meta: DataFrame, nodes: DataFrame, picks: dict[tuple, tuple]) -> DataFrame:
    """``rows`` with the ``paths`` picked for their day and segment and the ``scores`` under each; both null for other businesses."""
    models = load_ensembles(meta, nodes, [p for paths in picks.values() for p in paths if p])
    named = [(day, business, list(paths), [models.number.get(p) for p in paths]) for (day, business), paths in picks.items()]
    table = spark.createDataFrame(named, "day DATE, business STRING, paths ARRAY<STRING>, models ARRAY<INT>")
    chosen = rows.join(F.broadcast(table), ["day", "business"], "left")
    none = F.array().cast("array<int>")
    return chosen.withColumn("scores", scores(spark, models, F.coalesce("models", none))).drop("models")


def model_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each segment's abnormal share would change if the next day's forest scored the day's views."""
    meta, nodes = read_model_tables(spark, tables_dir)
    rows = feature_rows(spark, tables_dir).withColumn("day", timestamp_to_date(F.col("timestamp"))).where(F.col("business").isin(*FORESTS))
    picks = daily_forests(rows, meta, nodes, (0, 1))
    current, following = F.get("scores", F.lit(0)), F.get("scores", F.lit(1))
    scored = with_daily_scores(spark, rows.select("day", "business", *FEATURE_SLOTS), meta, nodes, picks)
    scored = scored.select("day", "business", F.get("paths", F.lit(0)).alias("current_path"), F.get("paths", F.lit(1)).alias("next_path"), current.alias("now"), following.alias("next"))
    counted = scored.groupBy("day", "business", "current_path", "next_path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum((F.col("now") == 1.0).cast("long")).alias("n_current"), F.sum((F.col("next") == 1.0).cast("long")).alias("n_next"),
        F.sum((F.col("now") != F.col("next")).cast("long")).alias("n_changed"),
    )
    return counted.withColumn("share_change", (F.col("n_next") - F.col("n_current")) / F.col("n_rows"))
