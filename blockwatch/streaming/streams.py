"""The five incremental jobs: victim enrichment, daily counts, first incident points, court
results and ledger upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blockwatch.functions import clean as C
from blockwatch.operators import courts as CO
from blockwatch.operators import ledger as L
from blockwatch.operators import pages as P
from blockwatch.operators import reports as R
from blockwatch.operators import victims as V
from blockwatch.operators.versions import current_version, publish_version
from blockwatch.sources.tables import SCHEMAS


def landed(spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the table's Parquet data landing in `folder`, read with the table's declared
    schema. Each `<table>*.parquet` there may be a single file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, then stop. Restarting resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- court results

def court_lookups_stream(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Flatten case lists as shards land; the file sink's log makes output exactly-once."""
    cases = CO.combine_shards(landed(spark, "court_lookups", source))
    run_until_caught_up(cases.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- victim enrichment

def victims_stream_enrich(spark: SparkSession, source: str, out: str, checkpoint: str, enrich) -> DataFrame:
    """Enrich each landed batch against the static tables and append it to a year-partitioned
    table. `enrich(batch) -> DataFrame` returns rows with cartodb_id and the contract fields.
    A batch is written under its batch id and replaces any earlier attempt of the same batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch).withColumn("year", F.substring("date", 1, 4).try_cast("int")) \
            .withColumn("batch", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch", "year").parquet(out)

    run_until_caught_up(landed(spark, "shooting_victims", source).writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(out).drop("batch", "year")


# ---------------------------------------------------------------- daily counts

def victims_stream_daily_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Running per-day counts in streaming state (no watermark: late and future rows count);
    each batch rewrites the changed days and the cumulative totals of their years as a new
    version of the output table."""
    days = R.daily_counts(V.cleaned(landed(spark, "shooting_victims", source)))

    def merge(changed: DataFrame, batch_id: int) -> None:
        current = current_version(spark, out)
        changed = changed.select("day", "victims")
        if current:
            old = spark.read.parquet(current).select("day", "victims")
            merged = old.join(changed, "day", "left_anti").unionByName(changed)
        else:
            merged = changed
        publish_version(R.cumulative(merged), out)

    run_until_caught_up(days.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    current = current_version(spark, out)
    return spark.read.parquet(current)


# ---------------------------------------------------------------- first incident points

def incidents_stream_first_point(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Per canonical key, the located incident row with the lowest cartodb_id, kept in
    streaming state; each batch merges the keys it changed into a new version of the lookup."""
    inc = landed(spark, "crime_incidents", source)
    firsts = inc.select(C.canonical_key("dc_key").alias("dc_key"), "cartodb_id", "geometry") \
        .where(F.col("dc_key").isNotNull() & F.col("geometry").isNotNull()) \
        .groupBy("dc_key").agg(F.min(F.struct("cartodb_id", "geometry")).alias("m")) \
        .select("dc_key", "m.cartodb_id", "m.geometry")

    def merge(changed: DataFrame, batch_id: int) -> None:
        current = current_version(spark, out)
        if current:
            old = spark.read.parquet(current)
            merged = old.join(changed, "dc_key", "left_anti").unionByName(changed)
        else:
            merged = changed
        publish_version(merged, out)

    run_until_caught_up(firsts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return spark.read.parquet(current_version(spark, out))


# ---------------------------------------------------------------- ledger upserts

def ledger_stream_upsert(spark: SparkSession, source: str, stored_ledger: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Judge each landed page against the stored ledger only (rollover, lengths, monotonic), keep
    accepted page rows and rejections in tables, and write each new ledger version (stored rows
    upserted with every accepted page so far) without touching the one being read. The result
    does not depend on arrival order."""
    stored = L.parse_ledger(stored_ledger)

    def judge(batch: DataFrame, batch_id: int) -> None:
        rows = L.judged_pages(batch)
        mono = L.monotonic_gate(stored, rows).select("page_id", F.col("passed").alias("monotonic_ok"))
        judged = rows.join(mono, "page_id") \
            .withColumn("accepted", F.col("rollover_ok") & F.col("lengths_ok") & F.col("monotonic_ok")
                        & F.col("as_of").isNotNull()) \
            .withColumn("batch", F.lit(batch_id))
        judged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch") \
            .parquet(f"{out}/judged")
        accepted = spark.read.parquet(f"{out}/judged").where("accepted")
        publish_version(L.ledger_upsert(stored, accepted), f"{out}/ledger")

    run_until_caught_up(landed(spark, "stat_pages", source).writeStream.foreachBatch(judge), checkpoint)
    current = current_version(spark, f"{out}/ledger")
    if current is None:
        return L.ledger_upsert(stored, spark.createDataFrame(
            [], "page_id bigint, series string, fetched_at timestamp_ntz, as_of timestamp_ntz, total bigint"))
    return spark.read.parquet(current)


def rejected_pages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/judged").where(~F.col("accepted"))
