"""Street blocks whose surroundings see more shootings than chance explains."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.operators.ordering import global_position
from blockwatch.operators.streets import BLOCK_KEYS, named_segments
from blockwatch.session import written


def poisson_tail(least: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The chance that a Poisson variable with each `mean` reaches `least` or more.

    Sums the terms on the side that `least` lies on, from the largest down, so small chances stay exact.
    """
    above = least > mean
    start = np.maximum(np.where(above, least, least - 1), 0).astype(float)
    rate = np.maximum(mean, 1e-300)
    first = np.exp(start * np.log(rate) - rate - np.vectorize(math.lgamma, otypes=[float])(start + 1))
    term, total, step = np.ones(len(start)), np.ones(len(start)), 0
    while (term > 1e-17 * total).any():
        step += 1
        term = term * np.where(above, rate / (start + step), np.maximum(start - step + 1, 0) / rate)
        total += term
    side = np.clip(first * total, 0, 1)
    return np.where(least <= 0, 1.0, np.where(above, side, 1 - side))


def _chance(least: pd.Series, mean: pd.Series) -> pd.Series:
    return pd.Series(poisson_tail(least.to_numpy(), mean.to_numpy()))


def block_centres(directory: DataFrame) -> DataFrame:
    """The middle (x, y in feet) of the ranges that all network segments of each block span."""
    middle = lambda c: ((F.min(f"v.{c}") + F.max(f"v.{c}")) / 2).alias(c)
    return named_segments(directory).select(*BLOCK_KEYS, F.explode("geometry").alias("v")).groupBy(*BLOCK_KEYS).agg(middle("x"), middle("y"))


def hot_spot_clusters(blocks: DataFrame, feet: float = 1320.0, false_share: float = 0.05) -> DataFrame:
    """Judge every block (segment_id, x, y, incidents, any others) by the incidents within `feet` of it.

    Adds near_incidents, expected (what as many average blocks would have) and hot. Hot blocks are chosen by
    the Benjamini-Hochberg rule: about `false_share` of them, at most, are expected to be chance. A block
    without a centre has no neighbours but itself.

    Blocks meet only those of the nine squares around them, and the pairs are added up where they are made.
    """
    blocks = written(blocks, "block_incidents")
    size = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.avg("incidents").alias("mean")).first()
    square = lambda c: F.floor(F.col(c) / feet)
    around = lambda c: F.explode(F.sequence(square(c) - 1, square(c) + 1))
    here = blocks.where("x is not null and y is not null")
    seekers = here.select("segment_id", "x", "y", around("x").alias("sx")).select("segment_id", "x", "y", "sx", around("y").alias("sy"))
    others = here.select(F.col("segment_id").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), "incidents", square("x").alias("sx"), square("y").alias("sy"))
    near = seekers.join(others, ["sx", "sy"]).where(
        (F.col("segment_id") != F.col("other")) & (F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= feet))
    sums = near.groupBy("segment_id").agg(F.count(F.lit(1)).alias("near_blocks"), F.sum("incidents").alias("near_incidents"))
    judged = blocks.join(sums, "segment_id", "left").withColumns({
        "near_incidents": F.col("incidents") + F.coalesce("near_incidents", F.lit(0)),
        "expected": (1 + F.coalesce("near_blocks", F.lit(0))) * F.lit(size["mean"])})
    judged = written(judged.withColumn("chance", F.pandas_udf(_chance, "double")("near_incidents", "expected")).drop("near_blocks"), "block_chances")
    ranked = global_position(judged.select("chance", "segment_id"), "chance", "segment_id")
    limit = ranked.where(F.col("chance") <= false_share * F.col("position") / size["blocks"]).agg(F.max("chance")).first()[0]
    return judged.withColumn("hot", F.lit(False) if limit is None else F.col("chance") <= limit).drop("chance")
