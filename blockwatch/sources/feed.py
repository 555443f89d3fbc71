"""Feed and street-segment scans with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.sources.tables import SCHEMAS, Tables


def scan_feed(spark: SparkSession, path: str, table: str, fields: list[str],
              predicate: Column | None = None) -> DataFrame:
    """Read a feed with its declared schema (no inference): `fields`, then geometry, for rows
    meeting `predicate`. The predicate and the projection reach the Parquet scan."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    cols = [c for c in fields if c != "geometry"] + ["geometry"]
    return df.select(*cols)


def key_list_predicate(keys: list[str], column: str = "dc_key") -> Column:
    """A membership predicate; an empty key list selects nothing (never an error)."""
    return F.col(column).isin(*keys) if keys else F.lit(False)


def street_segments(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(centerlines, network) with the columns later steps use, renamed."""
    centerlines = t.street_centerlines.select(
        F.col("seg_id").alias("segment_id"), F.col("stname").alias("street_name"), "l_f_add", "geometry")
    network = t.street_network.select("seg_id", "length", "geometry")
    return centerlines, network
