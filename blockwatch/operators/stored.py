"""Derived dimension tables written once per input content and reused by later jobs.

Street blocks and the boundary index depend only on slowly changing inputs (street segments,
boundary layers). A job fingerprints those inputs with one aggregate, and reads the table written
for that fingerprint under the shared folder if it exists, else builds and writes it. Changed
inputs give a new fingerprint, so a stale table is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.session import shared_dir

# Raise this with every change to how a stored table is built.
BUILD_VERSION = 2


def fingerprint(*inputs: DataFrame) -> str:
    """Row count and an order-free sum of 64-bit row hashes of each input, as text."""
    parts = []
    for df in inputs:
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{row['n']}-{row['h']}")
    return "_".join(p.replace("-", "m") for p in parts)


def committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Tables under `folder` whose write was committed, by name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def stored_table(name: str, inputs: list[DataFrame], build: Callable[[], DataFrame],
                 version: int = BUILD_VERSION) -> DataFrame:
    """The table `build()` makes from `inputs`, read from the shared folder when already written.

    Every write goes to a folder of its own and counts once Spark has committed it, so one that was
    cut short is never read; the next call builds the table again. A changed `build` needs a new
    `version`, else the table of the old one is served.
    """
    spark = inputs[0].sparkSession
    folder = f"{shared_dir(spark)}/blockwatch-tables/{name}/v{version}-{fingerprint(*inputs)}"
    if not committed_tables(spark, folder):
        build().write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(committed_tables(spark, folder)[0])
