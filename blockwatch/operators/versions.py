"""Tables that are replaced whole or part by part, where readers always find the last complete version.

Each version is a folder of its own, numbered in order. It counts from the moment Spark commits its
write, which is one step, so a run that stops anywhere before leaves the version before it current. No
version is ever changed, and none is removed here: old ones can be cleared away by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.operators.stored import committed_tables


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the table's current version, or None before the first."""
    return max(committed_tables(spark, base), default=None)


def publish_version(df: DataFrame, base: str, write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Make `df`, which may derive from the current version, the next one. Returns its folder.

    `write` writes a DataFrame to a new folder; by default as Parquet. Of two runs that publish at the
    same time, the later name wins, and both versions are whole.
    """
    last = current_version(df.sparkSession, base)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 0
    path = f"{base.rstrip('/')}/{number:012d}-{uuid.uuid4().hex}"
    (write or (lambda rows, to: rows.write.parquet(to)))(df, path)
    return path


def read_parts(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """A table kept by `publish_changed_parts`: the newest version of each part."""
    whole = set(committed_tables(spark, base))
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/*/part=*")
    parts = [status.getPath() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]
    newest = {part.getName(): part.toString() for part in sorted(parts, key=str) if part.getParent().toString() in whole}
    # A part that lost all its rows is stored as one row of nulls.
    return spark.read.schema(schema).parquet(*newest.values()).dropna("all") if newest else spark.createDataFrame([], schema)


def publish_changed_parts(df: DataFrame, base: str, key: str, schema: str) -> str | None:
    """Bring a table kept in parts by `key`, which is never null, up to date with `df`.

    Only parts whose rows differ from the stored ones are written, all in one new version. Returns its
    folder, or None where nothing changed.
    """
    rows = df.persist()
    digest = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hash")]
    new = rows.groupBy(key).agg(F.struct(*digest).alias("new"))
    old = read_parts(df.sparkSession, base, schema).select(df.columns).groupBy(key).agg(F.struct(*digest).alias("old"))
    changed = new.join(old, key, "full").where(~F.col("new").eqNullSafe(F.col("old"))).persist()
    emptied = changed.where("new is null").select(F.col(key).alias("part"))
    stored = rows.join(changed.select(key), key, "left_semi").withColumn("part", F.col(key)).unionByName(emptied, allowMissingColumns=True)
    path = None if changed.isEmpty() else publish_version(stored, base, lambda part, to: part.write.partitionBy("part").parquet(to))
    changed.unpersist()
    rows.unpersist()
    return path
