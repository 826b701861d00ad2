"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.session import BROADCAST_ROWS, stored

__all__ = ["BROADCAST_ROWS", "broadcast_if_small", "stored"]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A broadcast hint where the stored ``table`` has at most ``BROADCAST_ROWS`` narrow rows; else as it is."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
