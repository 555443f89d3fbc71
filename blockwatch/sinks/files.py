"""Ledger CSV, year-total JSON objects and court-case JSON arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.sinks.wrapped import write_wrapped
from blockwatch.sources.tables import CASE_FIELDS


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """One CSV per series (folder series=<name>) with header date,total, ascending by date.

    `path` must be a new version folder: a plan never overwrites the folder it reads from.
    """
    text_date = F.when(F.col("date").isNotNull(),
                       F.replace(C.published_date_text("date"), F.lit("/"), F.lit("-")))
    rows = ledger.select("series", text_date.alias("date_text"), "date", "total")
    out = rows.repartition("series").sortWithinPartitions("series", "date") \
        .select("series", F.col("date_text").alias("date"), "total")
    out.write.mode("errorifexists").partitionBy("series").option("header", True).csv(path)


def write_year_totals(totals: DataFrame, path: str) -> None:
    """One JSON object per series (folder series=<name>): {"<year>": {"annual": n, "ytd": n}},
    years descending, both fields always present. A series has a few dozen years at most, so its
    object is built in one row."""
    entry = F.struct(F.col("year").cast("string").alias("key"),
                     F.struct("annual", "ytd").alias("value"))
    obj = totals.groupBy("series").agg(F.sort_array(
        F.collect_list(F.struct(F.col("year").alias("y"), entry.alias("kv"))), asc=False).alias("e"))
    text = obj.select("series", F.to_json(F.map_from_entries(F.transform("e", lambda x: x["kv"])),
                                          {"ignoreNullFields": "false"}).alias("value"))
    text.repartition("series").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("series").text(path)


def read_year_totals(spark, path: str) -> DataFrame:
    objs = spark.read.text(path)
    parsed = objs.select("series", F.explode(F.from_json("value", "map<string, struct<annual: bigint, ytd: bigint>>"))
                         .alias("year", "t"))
    return parsed.select("series", F.col("year").cast("int"), "t.annual", "t.ytd")


def write_case_arrays(cases: DataFrame, path: str, sharded: bool = True) -> None:
    """Case objects as JSON arrays: one file per shard (folder shard=<n>), or one file in all."""
    body = F.to_json(F.struct(*CASE_FIELDS), {"ignoreNullFields": "false"})
    order = [F.col("lookup_id"), F.col("case_no")]
    write_wrapped(cases, path, "shard" if sharded else None, order, body, "[\n", "\n]")
