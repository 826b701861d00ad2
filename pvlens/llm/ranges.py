"""Cut rows into ranges of a key that are about equal and the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys looked at for each range when choosing bounds.
KEYS_PER_RANGE = 100


def range_bounds(df: DataFrame, key: str, ranges: int, keys_per_range: int = KEYS_PER_RANGE) -> list[int]:
    """The lowest key of every range but the first.

    Bounds come from keys chosen by their hash, so they depend on the data alone and
    never on how Spark reads it.  They only place rows; every row gets a range.
    """
    keys = df.where(F.col(key).isNotNull()).select(key)
    every = max(1, keys.count() // (ranges * keys_per_range))
    chosen = sorted({r[0] for r in keys.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).distinct().collect()})
    return sorted({chosen[len(chosen) * i // ranges] for i in range(1, ranges)}) if chosen else []


def range_number(key: Column, bounds: list[int]) -> Column:
    """How many bounds are not above the key, by binary search; a null key is in range 0."""
    if not bounds:
        return F.lit(0)
    table, bits = F.lit(bounds).cast("array<long>"), len(bounds).bit_length()

    def step(low: Column, bit: Column) -> Column:
        next_low = low + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((next_low <= len(bounds)) & (F.get(table, next_low - 1) <= key), next_low).otherwise(low)

    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0), step)
