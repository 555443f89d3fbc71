"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.session import written


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges (a long, b long)` with the smallest node it is connected to.

    Alternating star contraction: each node's neighbours are re-linked to the smallest node in its
    neighbourhood, first those above it, then those below, until nothing changes. Every round is
    written out, and minima are taken with partial aggregates and joined from their own table, so
    a node with very many links is split like any skewed join key.

    Returns (node, component); self-links and repeated or null edges do no harm, and an empty edge
    table gives an empty result.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = written(pairs.distinct(), "links")
    state, seen = _state(pairs), None
    while state != seen:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = written(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")), "lowest")
        large = (both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .filter("u <> v").distinct())
        large = written(large, "links")
        low = written(large.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", F.col("low").alias("v")))
        pairs = written(small.filter("u <> v").distinct(), "links")
        state, seen = _state(pairs), state
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
