"""De-duplication of redelivered and replayed messages.

Rows sharing a non-NULL ``page_pv_id`` are one page view; a row without an id is
one view per ``(partition, offset)``.  Both cases become one grouping key, so the
input is read once and shuffled once, with a partial aggregate before the
shuffle.  The kept copy is the first (or last) by ``(timestamp, partition,
offset)``; it is the minimum (or maximum) of a struct that carries the row's own
columns.  Rows without an id spread over their own keys, so NULL ids never pile
into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["timestamp", "partition", "offset"]


def view_key() -> F.Column:
    """The page view id, or the message coordinates for a row without one."""
    coords = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return F.when(F.col("page_pv_id").isNotNull(), F.concat(F.lit("i"), F.col("page_pv_id"))).otherwise(
        F.concat(F.lit("c"), coords)
    )


def dedupe_page_views(rows: DataFrame, latest: bool = False) -> DataFrame:
    """One row per page view with ``n_copies``; NULL-id rows once per (partition, offset).

    ``rows`` must hold ``page_pv_id``, ``timestamp``, ``partition`` and ``offset``;
    its other columns are carried from the kept copy.
    """
    others = [c for c in rows.columns if c not in ORDER_COLUMNS]
    packed = F.struct(*[F.col(c) for c in ORDER_COLUMNS], *[F.col(c) for c in others])
    pick = F.max(packed) if latest else F.min(packed)
    grouped = rows.groupBy(view_key().alias("_view")).agg(pick.alias("_w"), F.count(F.lit(1)).alias("_n"))
    # Replays of a NULL-id row share (partition, offset) and count as one copy.
    n_copies = F.when(F.col("_w.page_pv_id").isNotNull(), F.col("_n")).otherwise(F.lit(1)).cast("bigint")
    return grouped.select(
        *[F.col(f"_w.{c}").alias(c) for c in ["page_pv_id", *ORDER_COLUMNS]],
        n_copies.alias("n_copies"),
        *[F.col(f"_w.{c}").alias(c) for c in others if c != "page_pv_id"],
    )
