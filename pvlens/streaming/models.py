"""Model choice across micro-batches: start-up choice, refresh between batches and
a per-batch record so that a replayed batch is scored exactly as the first time.

At start the models dated ``start_lags`` days before the clock are chosen, each
kind falling back on its own; a kind with no loadable model stops the job.
Before each later batch the models dated ``refresh_lag`` days back are checked
(no fallback): only when every kind has one, and any differs from what is
loaded, are all of them loaded and swapped in together.  A failure while
loading keeps the models in use.  The chosen paths and the batch's ``dt`` are
stored per batch id beside the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.sources import models as store

LOG_SCHEMA = "kind STRING, model_path STRING, dt STRING"


class ModelTracker:
    def __init__(self, spark: SparkSession, meta: DataFrame, nodes: DataFrame, kinds: list[str],
                 log_path: str, start_lags=store.DEFAULT_LAGS, refresh_lag: int = 2):
        self.spark = spark
        self.meta = meta
        self.nodes = nodes
        self.kinds = list(kinds)
        self.log_path = log_path.rstrip("/")
        self.start_lags = tuple(start_lags)
        self.refresh_lag = refresh_lag
        self.loaded: dict[str, store.SavedModel] = {}

    @property
    def paths(self) -> dict[str, str]:
        return {kind: model.path for kind, model in self.loaded.items()}

    def _load_all(self, paths: dict[str, str]) -> dict[str, store.SavedModel]:
        cache = {m.path: m for m in self.loaded.values()}
        return {kind: cache.get(p) or store.load_model(self.meta, self.nodes, p) for kind, p in paths.items()}

    def start(self, clock) -> None:
        paths = store.chosen_paths(self.spark, self.meta, self.nodes, clock, self.start_lags, self.kinds)
        missing = [k for k in self.kinds if not paths.get(k)]
        if missing:
            raise RuntimeError(f"no loadable model for {', '.join(missing)} at {clock}; the job cannot start")
        self.loaded = self._load_all({k: paths[k] for k in self.kinds})

    def refresh(self, clock) -> bool:
        """Swap in the models dated ``refresh_lag`` days back when all kinds have one."""
        date = store.model_date_for(clock, self.refresh_lag)
        wanted = {kind: f"{date}/{kind}" for kind in self.kinds}
        if wanted == self.paths:
            return False
        if store.loadable_paths(self.meta, self.nodes, list(wanted.values())) != set(wanted.values()):
            return False
        try:
            self.loaded = self._load_all(wanted)
        except Exception:
            return False
        return True

    def _recorded(self, batch_id: int):
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.log_path}/batch_id={batch_id}").collect()
        except AnalysisException:
            return None
        return rows or None

    def _resume(self, batch_id: int) -> None:
        """Load the models of the last batch before this one, if the job ran before."""
        try:
            log = self.spark.read.schema(f"{LOG_SCHEMA}, batch_id BIGINT").parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        last = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.loaded = self._load_all({r["kind"]: r["model_path"] for r in self._recorded(last)})

    def for_batch(self, batch_id: int, clock, batch_dt: str | None = None) -> tuple[dict, str | None]:
        """The models (by kind) and ``dt`` for a batch: as recorded, else chosen now and recorded."""
        recorded = self._recorded(batch_id)
        if recorded:
            self.loaded = self._load_all({r["kind"]: r["model_path"] for r in recorded})
            return dict(self.loaded), recorded[0]["dt"]
        if not self.loaded:
            self._resume(batch_id)
        if not self.loaded:
            self.start(clock)
        else:
            self.refresh(clock)
        rows = [(kind, path, batch_dt) for kind, path in self.paths.items()]
        (
            self.spark.createDataFrame(rows, LOG_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.log_path}/batch_id={batch_id}")
        )
        return dict(self.loaded), batch_dt
