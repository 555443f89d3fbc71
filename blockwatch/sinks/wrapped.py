"""Write one wrapped text document per key (a GeoJSON FeatureCollection, a JSON array) without
collecting a key's rows anywhere: rows are sorted inside their partition, and each row becomes one
line carrying the opening text (first row), a separating comma, or the closing text (last row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blockwatch.operators.sizing import broadcast_if_small


def write_wrapped(df: DataFrame, path: str, key: str | None, order: list[Column], body: Column,
                  opening: str, closing: str, compression: str | None = None) -> None:
    """Write `body` lines into one file per value of `key` (one file in all when key is None).

    Every row of a key lands in one partition (hash-partitioned by the key), then the writer's
    `partitionBy` gives one file per key folder. Existing key folders are replaced whole; the file
    commit protocol leaves no partial file after a failed attempt.
    """
    k = key or "__k"
    if not key:
        df = df.withColumn(k, F.lit(0))
    # Rows per key from a map-side combined count (one row per key), so no window buffers a key.
    counts = broadcast_if_small(df.groupBy(k).agg(F.count(F.lit(1)).alias("__n")).withColumnRenamed(k, "__key"))
    keyed = df.repartition(F.col(k)).join(counts, F.col(k).eqNullSafe(F.col("__key"))).drop("__key")
    numbered = keyed.withColumn("__rn", F.row_number().over(Window.partitionBy(k).orderBy(*order)))
    line = F.concat(
        F.when(F.col("__rn") == 1, F.lit(opening)).otherwise(F.lit("")),
        body,
        F.when(F.col("__rn") == F.col("__n"), F.lit(closing)).otherwise(F.lit(",")),
    )
    out = numbered.select(k, "__rn", line.alias("value")).sortWithinPartitions(k, "__rn").drop("__rn")
    if not key:
        out = out.drop(k)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    if key:
        writer = writer.partitionBy(key)
    writer.text(path)
