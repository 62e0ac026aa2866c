"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup shipped to every task as a broadcast; larger tables join by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs on the lookup table alone (a cheap action); a table over
    the limit is returned unmarked and Spark joins it by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key (smallest value wins), so the optimizer knows keys are unique."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
