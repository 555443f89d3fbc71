"""Court lookups: flatten landed case lists, draw and split incident keys for outside fetchers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blockwatch.operators.ordering import global_position
from blockwatch.sources.tables import CASE_FIELDS


def combine_shards(lookups: DataFrame) -> DataFrame:
    """One row per case element over every lookup of every shard; duplicates stay."""
    return lookups.select("lookup_id", "shard", "dc_key", F.posexplode("cases").alias("case_no", "c")) \
        .select("lookup_id", F.col("case_no").cast("int"), "shard", "dc_key",
                *[F.col(f"c.{f}").alias(f) for f in CASE_FIELDS])


def distinct_keys(df: DataFrame, key: str = "dc_key") -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def sample_keys(df: DataFrame, n: int = 100, seed: int = 0, key: str = "dc_key") -> DataFrame:
    """Exactly min(n, distinct keys) distinct keys, without replacement.

    Keys are ranked by a seeded 64-bit hash of the key text (ties by the key), so every key is
    equally likely and the draw is the same on any layout. A top-n, so only n rows per task meet.
    """
    keys = distinct_keys(df, key)
    return keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def chunk_of(i, d, chunks: int):
    """0-based chunk of 0-based index `i` when `d` items are split into `chunks` parts whose
    sizes differ by at most one, larger parts first."""
    q = F.floor(d / chunks)
    r = d - q * chunks
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1)))) \
        .cast("int")


def key_worklist(keys: DataFrame, chunks: int, key: str = "dc_key") -> DataFrame:
    """Each key once with its chunk in [0, chunks): sizes differ by at most one, larger first."""
    if chunks < 1:
        raise ValueError("chunks must be at least 1")
    indexed = global_position(keys.select(key), F.xxhash64(F.col(key)), F.col(key), name="__pos",
                              total_name="__d")
    return indexed.select(chunk_of_position("__pos", "__d", chunks).alias("chunk"), key)


def chunk_of_position(position_col, total_col, chunks: int):
    return chunk_of(F.col(position_col) - 1, F.col(total_col), chunks)


def answers(published: DataFrame, lookups: DataFrame) -> DataFrame:
    """What the portal has answered so far for every published incident number.

    One row per distinct key of `published`: lookups (0 if still unanswered), cases (different docket
    numbers found) and last_looked_up. Keys are compared as text.
    """
    asked = lookups.groupBy("dc_key").agg(F.count(F.lit(1)).alias("lookups"), F.max("looked_up_at").alias("last_looked_up"))
    dockets = lookups.select("dc_key", F.explode("cases.docket_number").alias("docket")).groupBy("dc_key").agg(
        F.countDistinct("docket").alias("cases"))
    return distinct_keys(published).join(asked, "dc_key", "left").join(dockets, "dc_key", "left").select(
        "dc_key", F.coalesce("lookups", F.lit(0)).alias("lookups"), F.coalesce("cases", F.lit(0)).alias("cases"), "last_looked_up")


def case_delays(victims: DataFrame, lookups: DataFrame) -> DataFrame:
    """Share of each year's incidents with a court case within so many days (a Kaplan-Meier estimate).

    `victims` has key and event_time. An incident without a case counts for as long as it was followed,
    which is until its last lookup; never looked up, it is left out. So incidents whose cases are still to come don't
    lower the share of recent years. Returns year, days, at_risk, filed and share for each delay that occurs.

    Incidents are first counted by year and days, so the running totals see a few thousand rows a year.
    """
    incidents = victims.where(F.col("key").isNotNull() & F.col("event_time").isNotNull()).groupBy("key").agg(
        F.to_date(F.min("event_time")).alias("day"))
    text = F.col("c.filing_date")
    filings = lookups.select(F.explode("cases").alias("c")).select(
        F.concat(F.lit("20"), F.col("c.dc_number")).alias("key"),
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")).alias("filed_on")).dropna().distinct()
    filed = incidents.join(filings, "key").where(F.col("filed_on") >= F.col("day")).groupBy("key").agg(F.min("filed_on").alias("filed_on"))
    followed = lookups.groupBy(F.col("dc_key").alias("key")).agg(F.to_date(F.max("looked_up_at")).alias("seen_on"))
    until = incidents.join(filed, "key", "left").join(followed, "key", "left").select(
        F.year("day").alias("year"), F.datediff(F.coalesce("filed_on", "seen_on"), "day").alias("days"), F.col("filed_on").isNotNull().alias("is_filed"))
    counts = until.where("days is not null").groupBy("year", "days").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("is_filed").alias("filed"))
    year = Window.partitionBy("year")
    at_risk = counts.withColumn("at_risk", F.sum("incidents").over(year.orderBy(F.desc("days")))).where("filed > 0")
    unfiled = F.product(1 - F.col("filed") / F.col("at_risk")).over(year.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("year", "days", "at_risk", "filed", (1 - unfiled).alias("share"))
