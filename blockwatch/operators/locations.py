"""Victims without a usable point: how well location repair places them, and where their address puts them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.functions import geometry as G
from blockwatch.operators import victims as V
from blockwatch.operators.ordering import global_position
from blockwatch.operators.spread import left_join_spread
from blockwatch.session import written
from blockwatch.sources.tables import POINT


def repair_accuracy(victims: DataFrame, incidents: DataFrame) -> DataFrame:
    """How far repair would misplace victims (cartodb_id, key, year, geometry) whose own point is known.

    Repairs each victim as if its point were missing. Returns, for each year, the victims compared and the exact median and
    90th percentile of the distance in feet, interpolated between neighbours.

    Errors are ranked by one distributed sort, so no task holds all errors of a year.
    """
    known = victims.where(F.col("geometry").isNotNull() & F.col("key").isNotNull())
    moved = V.backfill(known.withColumn("repaired", F.lit(None).cast(POINT)), incidents, "repaired")
    own, other = G.project_point("geometry"), G.project_point("repaired")
    errors = moved.where("repaired is not null").select("cartodb_id", "year", F.hypot(own["x"] - other["x"], own["y"] - other["y"]).alias("feet"))
    ranked = global_position(written(errors, "repair_errors"), "year", "feet", "cartodb_id")
    years = ranked.groupBy(F.col("year").alias("of")).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("compared"))
    placed = ranked.join(F.broadcast(years), F.col("year").eqNullSafe(F.col("of")))  # a row for each year

    def percentile(share: float) -> Column:
        weight = 1 - F.abs(F.col("position") - F.col("first") - share * (F.col("compared") - 1))
        return F.sum(F.when(weight > 0, weight * F.col("feet")))

    return placed.groupBy("year", "compared").agg(percentile(0.5).alias("median_ft"), percentile(0.9).alias("p90_ft"))


def _plain(text: str) -> Column:
    """Without outer and repeated spaces, and with A to Z as capitals."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim(F.regexp_replace(text, " +", " ")), letters, letters.upper())


def locate_by_address(victims: DataFrame, blocks: DataFrame, max_length: float = V.LONG_BLOCK_FEET) -> DataFrame:
    """Place victims (cartodb_id, location) on the street block that their address names.

    An address reads like '1400 BLOCK N 5TH ST'. Each victim gets the block's segment_id, street_name and
    block_number, and as geometry (lon/lat) the middle of one of the stretches of its line. They are null
    where the address is missing, has another form, or names no block shorter than `max_length` feet.
    """
    address = r"^([0-9]+) BLOCK (.+)\z"
    plain = _plain("location")
    number = F.when(plain.rlike(address), F.regexp_extract(plain, address, 1).try_cast("long"))
    asked = written(victims.select("cartodb_id", F.when(number.isNotNull(), F.regexp_extract(plain, address, 2)).alias("street"),
                                   C.hundred_block(number).alias("hundred")), "addresses")
    line, half = F.col("geometry"), F.floor(F.size("geometry") / 2).cast("int")
    ends = F.get(line, half), F.get(line, F.greatest(half - 1, F.lit(0)))
    middle = G.unproject_point(G.point((ends[0]["x"] + ends[1]["x"]) / 2, (ends[0]["y"] + ends[1]["y"]) / 2))
    named = blocks.where(F.col("length") < max_length).groupBy(_plain("street_name").alias("street"), F.col("block_number").alias("hundred")).agg(
        F.min_by(F.struct(F.col("segment_id").cast("string").alias("segment_id"), "street_name", "block_number", middle.alias("geometry")), "segment_id").alias("block"))
    counts = asked.where("street is not null").groupBy("street", "hundred").agg(F.count(F.lit(1)).alias("rows"))
    return left_join_spread(asked, named, ["street", "hundred"], counts).select("cartodb_id", "block.*")
