"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.text_arrays import slices
from blockwatch.llm.token_ids import SLICE_BYTES, encoder, shipped_tokenizer
from blockwatch.operators.versions import current_version, publish_version

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "batch string, source string, lang string, tokenizer string, documents long, tokens long"


def summed(changes: DataFrame) -> DataFrame:
    """Changes of the same group in one row."""
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def undone(changes: DataFrame) -> DataFrame:
    """The changes that take others back."""
    return changes.select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def estimated_changes(docs: DataFrame, version: str, token_bytes: float = 4.0,
                      source: str = "source", lang: str = "lang", text: str = "text") -> DataFrame:
    """What added documents bring, by the usual length of a token, before they are tokenized."""
    size = F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / token_bytes)
    return summed(docs.select(F.col(source).alias("source"), F.col(lang).alias("lang"), F.lit(version).alias("tokenizer"),
                              F.lit(1).cast("long").alias("documents"), size.cast("long").alias("tokens")))


def token_changes(changes: DataFrame, tokenizer_file: str, version: str, sign: str | None = None,
                  source: str = "source", lang: str = "lang", text: str = "text") -> DataFrame:
    """What a set of changed documents adds to the totals: one row per source and language.

    The column named by `sign` holds 1 for an added document and -1 for a removed one; without it
    all are added. A revised document is two rows, the old one removed and the new one added. Counts
    are summed before any row is shuffled. A null text has no tokens but counts as a document; null
    sources and languages are groups of their own; rows with a null sign change nothing.
    """
    spec = shipped_tokenizer(changes.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            yield pa.record_batch({"source": batch["source"], "lang": batch["lang"], "sign": batch["sign"],
                                   "tokens": pa.array(tokens.counts(batch["text"]), pa.int64())})

    rows = changes.select(F.col(source).alias("source"), F.col(lang).alias("lang"),
                          (F.col(sign) if sign else F.lit(1)).cast("long").alias("sign"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "source string, lang string, sign long, tokens long").filter("sign is not null")
    return counted.groupBy("source", "lang").agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")).withColumn("tokenizer", F.lit(version))


def _store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current version: a row for each group, and one for each batch that it includes."""
    path = current_version(spark, store)
    return spark.read.schema(SCHEMA).parquet(path) if path else spark.createDataFrame([], SCHEMA)


def commit_batch(store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals, unless a batch of this name is in them already.

    The new totals and the names of their batches are written as one new version of the store, so a
    run that stops earlier changes nothing and can be repeated. A batch's first figures stay: to correct
    them, commit the difference under another name. Returns whether the batch was new. Only one run at
    a time may commit to a store.
    """
    now = _store(changes.sparkSession, store)
    if not now.filter(F.col("batch") == batch).isEmpty():
        return False
    names = now.filter("batch is not null").unionByName(now.sparkSession.createDataFrame([(batch,)], "batch string"), allowMissingColumns=True)
    totals = summed(now.filter("batch is null").drop("batch").unionByName(changes)).withColumn("batch", F.lit(None).cast("string"))
    publish_version(totals.unionByName(names), store)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents and tokens, without groups that are empty."""
    return _store(spark, store).filter("batch is null and (documents <> 0 or tokens <> 0)").drop("batch")
