"""Joins that keep a key with very many rows from filling one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy if it has more than one row in so many, so there are fewer heavy keys than this.
HEAVY_SHARE = 1_000
# Keys with fewer rows than this are never worth spreading.
LEAST_ROWS = 100_000


def left_join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], counts: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """`rows` left-joined to `lookup`, which has each of `keys` once, with heavy and null keys spread.

    `counts` holds the keys of `rows` with their number of rows, as `rows`. The rows of a heavy key are
    dealt over as many parts as it takes to make each part an ordinary one, and the key's lookup row is
    repeated in each. Rows with a null key match nothing, and are dealt over all parts. A row's part
    follows from its values, so a repeated task deals its rows alike.
    """
    limit = max((counts.agg(F.sum("rows")).first()[0] or 0) // HEAVY_SHARE, least)
    heavy = counts.where(F.col("rows") > limit).select(*keys, F.ceil(F.col("rows") / limit).cast("int").alias("__parts"))
    heavy = F.broadcast(heavy)  # fewer than HEAVY_SHARE rows
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    parts = F.when(missing, HEAVY_SHARE).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = rows.join(heavy, keys, "left").withColumn("__part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("__parts")
    repeated = lookup.join(heavy, keys, "left").withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))).drop("__parts")
    return dealt.join(repeated, [*keys, "__part"], "left").drop("__part")
