"""Outbreaks: chains of shootings in which each follows another closely in both place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.operators.components import connected_components
from blockwatch.session import written


def _seconds(time: Column) -> Column:
    """Seconds of local time, free of any time zone and its clock changes."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)


def outbreaks(victims: DataFrame, feet: float = 400.0, hours: int = 336) -> DataFrame:
    """Group victims (cartodb_id, key, is_fatal, event_time, x, y in feet) that are linked, over any
    number of steps, by being at most `feet` and at most `hours` apart.

    Returns one row per outbreak of two or more incidents: outbreak_id (its lowest cartodb_id), incidents,
    victims, fatal, first_time and last_time. Victims without a point or a time take no part.

    Victims at one point and in one period of `hours` are all linked, so they count as one node, whatever
    their number: a default point shared by a tenth of all victims has no more nodes than periods. Nodes
    are then compared with those of the neighbouring squares in the same and the next period.
    """
    span = hours * 3_600
    timed = victims.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("event_time").isNotNull())
    timed = timed.withColumn("t", _seconds(F.col("event_time"))).withColumn("period", F.floor(F.col("t") / span))
    incidents = written(timed.groupBy("x", "y", "period", "key").agg(
        F.min("cartodb_id").alias("id"), F.count(F.lit(1)).alias("victims"), F.count_if("is_fatal").alias("fatal"),
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.min("event_time").alias("first"), F.max("event_time").alias("last")), "incident_points")
    nodes = written(incidents.groupBy("x", "y", "period").agg(F.min("id").alias("node"), F.min("t0").alias("t0"), F.max("t1").alias("t1")), "outbreak_nodes")

    square = lambda c: F.floor(F.col(c) / feet)
    around = lambda c: F.explode(F.sequence(square(c) - 1, square(c) + 1))
    early = nodes.select("node", "x", "y", "t1", F.col("period").alias("own"), around("x").alias("sx"), "period").select(
        "node", "x", "y", "t1", "own", "sx", around("y").alias("sy"), F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("period"))
    late = nodes.select(F.col("node").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), "t0",
                        square("x").alias("sx"), square("y").alias("sy"), "period")
    near = F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= feet
    soon = F.when(F.col("own") == F.col("period"), F.col("node") < F.col("other")).otherwise(F.col("t0") - F.col("t1") <= span)
    links = early.join(late, ["sx", "sy", "period"]).where(near & soon).select(F.col("node").alias("a"), F.col("other").alias("b"))

    groups = nodes.join(connected_components(links).withColumnRenamed("component", "outbreak_id"), "node", "left").select(
        "x", "y", "period", F.coalesce("outbreak_id", "node").alias("outbreak_id"))
    return incidents.join(groups, ["x", "y", "period"]).groupBy("outbreak_id").agg(
        F.countDistinct("key").alias("incidents"), F.sum("victims").alias("victims"), F.sum("fatal").alias("fatal"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time")).where("incidents >= 2")
