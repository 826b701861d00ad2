"""Shared inputs of the named jobs: staging rows, page views, detail rows and models.

Each function reads from a folder of input tables (a path argument) and returns a
lazy DataFrame; Catalyst prunes the columns a job does not use, down to the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.operators.dedupe import dedupe_page_views
from pvlens.operators.detail import Lookups, ods_to_detail
from pvlens.operators.enrich import enrich_user_agents, load_agent_rules
from pvlens.operators.features import with_slots
from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.sources import models as model_store
from pvlens.sources.tables import read_lookups, read_messages, read_model_tables, read_table

DEFAULT_AS_OF = "2026-03-08"


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its reject reason and the 33 typed fields."""
    return parse_messages(read_messages(spark, tables_dir))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines only (duplicates and replays included), with message columns."""
    return drop_unparsed(staging(spark, tables_dir))


def page_views(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per page view (earliest delivery kept) with the given columns."""
    wanted = list(dict.fromkeys(["page_pv_id", "timestamp", "partition", "offset", *columns]))
    return dedupe_page_views(parsed.select(*wanted))


def lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    return Lookups.from_tables(read_lookups(spark, tables_dir))


def agent_rules(spark: SparkSession, tables_dir: str) -> dict[str, list[dict]]:
    return load_agent_rules(read_table(spark, tables_dir, "agent_rules"))


def detail_rows(spark: SparkSession, tables_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Wide detail rows with message columns, one per parsed line."""
    parsed = parsed if parsed is not None else parsed_lines(spark, tables_dir)
    return ods_to_detail(parsed, lookups(spark, tables_dir))


def feature_rows(spark: SparkSession, tables_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Parsed lines with the agent-derived ids, the label and slots f0 .. f7."""
    parsed = parsed if parsed is not None else parsed_lines(spark, tables_dir)
    return with_slots(enrich_user_agents(parsed, agent_rules(spark, tables_dir)))


@dataclass
class ModelSet:
    """The models a job loads at start for one date."""

    wap: model_store.SavedModel | None
    pc: model_store.SavedModel | None
    tree: model_store.SavedModel | None
    paths: dict[str, str | None]

    def require_forests(self) -> tuple[model_store.SavedModel, model_store.SavedModel]:
        if self.wap is None or self.pc is None:
            missing = [k for k in (model_store.WAP_FOREST, model_store.PC_FOREST) if not self.paths.get(k)]
            raise RuntimeError(f"no loadable model for {', '.join(missing)}; the job cannot start")
        return self.wap, self.pc

    def require_tree(self) -> model_store.SavedModel:
        if self.tree is None:
            raise RuntimeError(f"no loadable model for {model_store.AUDIT_TREE}; the job cannot start")
        return self.tree


def load_model_set(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   lags=model_store.DEFAULT_LAGS, kinds=model_store.MODEL_KINDS) -> ModelSet:
    """Choose the dated models for ``as_of`` and load those that were found."""
    meta, nodes = read_model_tables(spark, tables_dir)
    return load_chosen(meta, nodes, model_store.chosen_paths(spark, meta, nodes, as_of, lags, kinds))


def load_chosen(meta: DataFrame, nodes: DataFrame, paths: dict[str, str | None]) -> ModelSet:
    def load(kind):
        path = paths.get(kind)
        return model_store.load_model(meta, nodes, path) if path else None

    return ModelSet(load(model_store.WAP_FOREST), load(model_store.PC_FOREST), load(model_store.AUDIT_TREE), paths)


def segment_of(business) -> F.Column:
    """Business without surrounding spaces, lower-cased; NULL or empty gives 'unknown'."""
    cleaned = F.lower(F.trim(business))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)
