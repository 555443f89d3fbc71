"""Broadcast only behind a checked size; otherwise leave the join to a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest build side, in rows, that a join may broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the DataFrame has at most `limit` rows.

    The count is one cheap aggregate over the (small, dimension-side) input. Above the limit the
    join falls back to a shuffle join, where adaptive execution can still split skewed partitions.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def broadcast_if_light(df: DataFrame, weight: Column, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the summed per-row `weight` is at most `limit`.

    For build sides whose rows nest arrays: the weight counts the flat items a row carries, so
    the check bounds the bytes shipped, not just the rows. One aggregate over the build side.
    """
    total = df.select(F.sum(weight)).first()[0]
    if (total or 0) <= limit:
        return F.broadcast(df)
    return df
