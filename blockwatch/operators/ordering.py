"""Dense global positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blockwatch.session import reuse


def global_position(df: DataFrame, *order: Column | str, name: str = "position",
                    total_name: str | None = None) -> DataFrame:
    """Add a dense 1-based position in the given order.

    The sort is a range-partitioned `orderBy` on a unique key, kept for reuse: both the
    per-partition counts and the final rows read the same sorted partitions, and a recomputed
    partition comes out identical because the order is total. Each row's position is its
    partition's offset (from per-partition counts, one row per partition) plus its index inside
    the partition, so no task ever holds more than its own partition. With `total_name`, the row
    count is added as that column.
    """
    ordered = reuse(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(F.lit(0))).alias("__total"),
    )
    first_id = F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + (F.col("__mid") - first_id) + 1)
        .withColumnRenamed("__total", total_name or "__total")
        .drop("__pid", "__mid", "__offset", *([] if total_name else ["__total"]))
    )
