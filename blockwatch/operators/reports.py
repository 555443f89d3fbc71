"""Dashboard aggregates over cleaned and enriched victims. All are grouped aggregations with
map-side partial combine, so hot keys (one block, one area, one year) never gather raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blockwatch.functions import clean as C


def _fatal_count(col: str = "fatal"):
    return F.count_if(F.col(col) == 1)


def block_hot_spots(attached: DataFrame) -> DataFrame:
    """Victims and fatal victims per attached block."""
    return attached.where(F.col("segment_id").isNotNull()).groupBy("segment_id", "street_name", "block_number") \
        .agg(F.count(F.lit(1)).alias("victims"), _fatal_count().alias("fatal")) \
        .withColumn("block_number", F.col("block_number").cast("long"))


def area_rows(labelled: DataFrame, layers=C.AREA_LAYERS) -> DataFrame:
    """One row per (victim, layer) with a non-null label: layer, label + the victim's columns."""
    stacked = F.explode(F.array(*[F.struct(F.lit(l).alias("layer"), F.col(l).alias("label")) for l in layers]))
    return labelled.withColumn("__a", stacked).select("*", "__a.layer", "__a.label").drop("__a") \
        .where(F.col("label").isNotNull())


def area_year_counts(labelled: DataFrame) -> DataFrame:
    return area_rows(labelled).where(F.col("event_year").isNotNull()) \
        .groupBy("layer", "label", F.col("event_year").alias("year")) \
        .agg(F.count(F.lit(1)).alias("victims"), _fatal_count().alias("fatal"))


def approx_distinct_incidents(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct canonical keys per (layer, label, year)."""
    rows = area_rows(labelled).where(F.col("event_year").isNotNull())
    return rows.groupBy("layer", "label", F.col("event_year").alias("year")).agg(
        F.approx_count_distinct("key", rsd).alias("incidents"))


def demographic_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(F.col("event_year").alias("year"), F.col("race_code").alias("race"), "sex", "age_group") \
        .agg(F.count(F.lit(1)).alias("victims"), _fatal_count().alias("fatal"))


def daily_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("victims"))


CUMULATIVE_SCHEMA = "day date, year int, victims long, cumulative long"


def cumulative(daily: DataFrame) -> DataFrame:
    """Running total from 1 January through each day; one small window per year."""
    w = Window.partitionBy("year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("year", F.year("day")).withColumn("cumulative", F.sum("victims").over(w)) \
        .select("day", "year", "victims", "cumulative")


def ytd_comparison(cleaned: DataFrame, as_of: dt.date) -> DataFrame:
    """Per year with victims dated on or before as_of: counts through as_of's month and day."""
    day = F.to_date("event_time")
    cutoff = as_of.month * 100 + as_of.day
    md = F.month(day) * 100 + F.dayofmonth(day)
    base = cleaned.where(F.col("event_time").isNotNull() & (day <= F.lit(as_of)))
    inside = md <= F.lit(cutoff)
    return base.groupBy(F.year(day).alias("year")).agg(
        F.count_if(inside).alias("ytd_victims"), F.count_if(inside & (F.col("fatal") == 1)).alias("ytd_fatal"))


def court_case_share(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("event_year").isNotNull()).groupBy(F.col("event_year").alias("year")).agg(
        F.count(F.lit(1)).alias("victims"), F.count_if("has_court_case").alias("with_case")
    ).withColumn("share", F.col("with_case") / F.col("victims"))


def hot_blocks_by_year(attached: DataFrame, k: int = 10) -> DataFrame:
    """Top-k blocks by victims per year; ties to the lower block id. The rank window is a
    per-year group limit over already-aggregated block counts."""
    counts = attached.where(F.col("segment_id").isNotNull() & F.col("event_year").isNotNull()) \
        .groupBy(F.col("event_year").alias("year"), "segment_id", "street_name", "block_number") \
        .agg(F.count(F.lit(1)).alias("victims"))
    w = Window.partitionBy("year").orderBy(F.col("victims").desc(), F.col("segment_id").cast("long"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("year", "rank", "segment_id", "street_name", F.col("block_number").cast("long"), "victims")


def top_blocks(attached: DataFrame, k: int = 20) -> DataFrame:
    """Heavy-hitter blocks by victims: exact per-block counts (combined map-side, one row per
    block) are within any error bound, then the top k by count, ties to the lower block id."""
    counts = attached.where(F.col("segment_id").isNotNull()).groupBy("segment_id") \
        .agg(F.count(F.lit(1)).alias("victims"))
    return counts.orderBy(F.col("victims").desc(), F.col("segment_id").cast("long")).limit(k)


def age_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of age per year (rank error <= 1/accuracy)."""
    rows = cleaned.where(F.col("age_value").isNotNull() & F.col("event_year").isNotNull())
    q = F.percentile_approx("age_value", [0.5, 0.9], accuracy)
    return rows.groupBy(F.col("event_year").alias("year")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def year_manifest(published: DataFrame) -> DataFrame:
    years = published.where(F.col("date").isNotNull()) \
        .select(F.substring("date", 1, 4).try_cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    return years.withColumn("rank", F.row_number().over(Window.orderBy(F.col("year").desc())).cast("int"))


BLOCK_COLUMNS = ["segment_id", "street_name", "block_number"]


def block_trend(attached: DataFrame) -> DataFrame:
    """Victims and fatal victims per block and year beside the same block's counts the year
    before, and the change in victims.

    A (block, year) row exists when the block had victims that year or the year before (up to
    the latest year with any victim), so blocks that went quiet show their fall to zero. Every
    aggregated count row also stands in for the next year, and one grouped sum lines the two up:
    no block-by-year grid is built and no window orders a block's rows.
    """
    rows = attached.where(F.col("segment_id").isNotNull() & F.col("event_year").isNotNull())
    latest = attached.select(F.max("event_year")).scalar()
    counts = rows.groupBy(*BLOCK_COLUMNS, F.col("event_year").alias("year")) \
        .agg(F.count(F.lit(1)).alias("victims"), _fatal_count().alias("fatal"))
    zero = F.lit(0).cast("long")
    here = counts.select(*BLOCK_COLUMNS, "year", "victims", "fatal",
                         zero.alias("prior_victims"), zero.alias("prior_fatal"))
    ahead = counts.where(F.col("year") < latest).select(
        *BLOCK_COLUMNS, (F.col("year") + 1).alias("year"), zero.alias("victims"), zero.alias("fatal"),
        F.col("victims").alias("prior_victims"), F.col("fatal").alias("prior_fatal"))
    both = here.unionByName(ahead).groupBy(*BLOCK_COLUMNS, "year").agg(
        *[F.sum(c).alias(c) for c in ["victims", "fatal", "prior_victims", "prior_fatal"]])
    return both.select(*BLOCK_COLUMNS[:2], F.col("block_number").cast("long"), "year", "victims", "fatal",
                       "prior_victims", "prior_fatal",
                       (F.col("victims") - F.col("prior_victims")).alias("change"))


def repeat_locations(located: DataFrame, min_years: int = 2) -> DataFrame:
    """Points where shootings recur: every exact victim location with victims in at least
    `min_years` distinct years, with its victims, fatal victims, years, and first and last year.

    Two grouped aggregations, each combined map-side: per (point, year), then per point. A point
    holding a large share of all victims (a default geocode) reaches the second step as one row
    per year.
    """
    rows = located.where(F.col("geometry").isNotNull() & F.col("event_year").isNotNull()) \
        .select(F.col("geometry.x").alias("lon"), F.col("geometry.y").alias("lat"),
                F.col("event_year").alias("year"), "fatal")
    per_year = rows.groupBy("lon", "lat", "year").agg(
        F.count(F.lit(1)).alias("victims"), _fatal_count().alias("fatal"))
    return per_year.groupBy("lon", "lat").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("victims").alias("victims"), F.sum("fatal").alias("fatal"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sort_array(F.collect_list("year")).alias("year_list"),
    ).where(F.col("years") >= min_years)


def area_rates(counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Victims per resident for each area and year of `area_year_counts`. Areas without a population
    above 0 keep their rows, with a null rate."""
    rate = F.when(F.col("population") > 0, F.col("victims") / F.col("population"))
    return counts.join(populations, ["layer", "label"], "left").select(
        "layer", "label", "year", "victims", "population", rate.alias("rate"))


def archive_changes(victims: DataFrame, published: DataFrame) -> DataFrame:
    """Incidents whose number of victims or deaths differs between the feed and the archive.

    Both sides are counted in one grouped pass. Rows whose key is not a number are one incident
    with a null key."""
    def side(df: DataFrame, fatal: Column, feed: int) -> DataFrame:
        return df.select(C.canonical_key("dc_key").alias("dc_key"), F.lit(feed).alias("feed"),
                         F.coalesce(fatal, F.lit(False)).cast("int").alias("death"))

    both = side(victims, F.col("fatal") == 1, 1).unionByName(side(published, F.col("fatal"), 0))
    old = 1 - F.col("feed")
    counts = both.groupBy("dc_key").agg(
        F.sum("feed").alias("feed_victims"), F.sum(old).alias("archive_victims"),
        F.sum(F.col("feed") * F.col("death")).alias("feed_fatal"), F.sum(old * F.col("death")).alias("archive_fatal"))
    return counts.where("feed_victims <> archive_victims or feed_fatal <> archive_fatal")
