"""Read GeoJSON FeatureCollections of any size, several tasks to a file.

A collection is one JSON document, so a line-based reader can't split it, and one task would parse all
of it. But each feature names its type: the text `"Feature"`, with its quotes, stands once in each
feature and, as quotes inside strings are escaped, nowhere else but as a value of just that text. So the
text reader takes it as the separator of records, and Spark cuts files between features as it would
between lines, whatever their layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwatch.sources.tables import POINT

SEPARATOR = '"Feature"'
MEMBERS = ("properties", "geometry")


def _members(text: Column) -> Column:
    """The members of the JSON object that a text begins with, each as JSON text."""
    return F.from_json(text, "map<string,string>")


def _feature(record: Column) -> Column:
    """The members of the feature that a record holds, or null.

    With the type first, a record begins with the rest of its feature, and ends with the start of the
    next. With the type last, it begins with the end of the feature before, or the collection's own
    start, and ends with all of its feature but the type.
    """
    first = record.rlike(r"^\s*,")
    after = _members(F.concat(F.lit('{"type":"Feature"'), record))
    start = F.regexp_replace(record, r'^(\s*\}\s*,\s*|(?s:.*?)"features"\s*:\s*\[\s*)', "")
    before = F.when(start.rlike(r'"type"\s*:\s*$'), _members(F.concat(start, F.lit(f"{SEPARATOR}}}"))))
    found = F.when(first, after).otherwise(before)
    held = sum((F.coalesce(F.map_contains_key(found, F.lit(m)), F.lit(False)).cast("int") for m in MEMBERS), F.lit(0))
    # A record without a feature is the start or end of its collection. All but the last end before a type.
    wrapper = record.rlike(r'^\s*(\}|$)|"features"\s*:\s*\[') & record.rlike(r'("type"\s*:|\}|^)\s*$')

    def stop(reason: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{reason}: "), F.substring(record, 1, 200))).cast("map<string,string>")

    return (F.when(held == len(MEMBERS), found)
            .when(first | (held > 0), stop("a feature is cut off or can't be told apart; whole files can be read with split=False"))
            .when(~wrapper, stop("neither a feature nor a collection")))


def read_features(spark: SparkSession, path: str, properties: T.StructType, split: bool = True) -> DataFrame:
    """One row per feature: `file`, partition columns, the given properties, geometry_type and
    coordinates (as JSON text, as their depth depends on the type).

    Features may have their type before or after both properties and geometry. Where it stands between
    them, or where some property is the very text `Feature`, reading stops with an error and nothing is
    lost in silence; `split=False` reads such files, each by one task.
    """
    if split:
        rows = spark.read.option("lineSep", SEPARATOR).text(path)
        extra = [c for c in rows.columns if c != "value"]
        found = rows.select(F.col("_metadata.file_path").alias("file"), *extra, _feature(F.col("value")).alias("feature")).filter("feature is not null")
    else:
        rows = spark.read.schema("features array<map<string,string>>").option("multiLine", True).json(path)
        extra = [c for c in rows.columns if c != "features"]
        found = rows.select(F.col("_metadata.file_path").alias("file"), *extra, F.explode("features").alias("feature"))
    parsed = found.select("file", *extra, F.from_json(F.col("feature")["properties"], properties).alias("properties"),
                          F.from_json(F.col("feature")["geometry"], "type string, coordinates string").alias("geometry"))
    return parsed.select("file", *extra, "properties.*", F.col("geometry.type").alias("geometry_type"), "geometry.coordinates")


def parse_point(coordinates: str = "coordinates") -> Column:
    """Point coordinates as a point; null where there is no geometry."""
    xy = F.from_json(coordinates, "array<double>")
    return F.when(F.size(xy) >= 2, F.struct(F.get(xy, F.lit(0)).alias("x"), F.get(xy, F.lit(1)).alias("y"))).cast(POINT)
