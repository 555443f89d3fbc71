"""Readers for landed files: ledger CSV, court-case JSON arrays, boundary GeoJSON, year archives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwatch.operators.ledger import parse_ledger
from blockwatch.sinks import geojson as GJ
from blockwatch.sources.features import parse_point, read_features
from blockwatch.sources.tables import CASE, CASE_FIELDS, POINT


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ledger CSVs in folders series=<name>, header date,total: (series, date, total).
    Declared schema; a date that does not parse gives null."""
    raw = spark.read.schema("date string, total bigint, series string").option("header", True) \
        .option("mode", "PERMISSIVE").csv(path)
    return parse_ledger(raw.select("series", "date", "total"))


def read_case_arrays(spark: SparkSession, path: str) -> DataFrame:
    """JSON arrays of case objects, in folders shard=<n>: one row per case object, all text."""
    schema = T.StructType(list(CASE.fields) + [T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).option("multiLine", True).json(path).select("shard", *CASE_FIELDS)


def read_boundary_collections(spark: SparkSession, path: str) -> DataFrame:
    """Boundary FeatureCollections, one per layer, in folders layer=<name> or as files named
    <layer>.geojson: layer, feature_id, label and the polygon as parts, rings and vertices."""
    props = T.StructType([T.StructField("feature_id", T.LongType()), T.StructField("label", T.StringType())])
    rows = read_features(spark, path, props)
    layer = F.col("layer") if "layer" in rows.columns else F.regexp_extract("file", r"([^/]+?)(\.geojson|\.json)?$", 1)
    return rows.select(layer.alias("layer"), "feature_id", "label",
                       GJ.parse_polygon("geometry_type", "coordinates").alias("geometry"))


# The published victim fields in contract order, with their types.
CONTRACT_SCHEMA = T.StructType([
    T.StructField("dc_key", T.StringType()), T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("fatal", T.BooleanType()),
    T.StructField("date", T.StringType()), T.StructField("age_group", T.StringType()),
    T.StructField("has_court_case", T.BooleanType()), T.StructField("age", T.DoubleType()),
    T.StructField("street_name", T.StringType()), T.StructField("block_number", T.DoubleType()),
    T.StructField("zip_code", T.StringType()), T.StructField("council_district", T.StringType()),
    T.StructField("police_district", T.StringType()), T.StructField("neighborhood", T.StringType()),
    T.StructField("school_name", T.StringType()), T.StructField("house_district", T.StringType()),
    T.StructField("senate_district", T.StringType()), T.StructField("segment_id", T.StringType()),
])
CONTRACT_ORDER = ["dc_key", "race", "sex", "fatal", "date", "age_group", "has_court_case", "age", "geometry",
                  "street_name", "block_number", "zip_code", "council_district", "police_district",
                  "neighborhood", "school_name", "house_district", "senate_district", "segment_id"]


def read_yearly_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stack every published year file, gzip or plain: the 19 contract fields, then year. A file's year
    is that of its folder year=<yyyy>, else the last four digits in its name, as in victims_2025.json.
    An absent or empty archive gives no rows."""
    try:
        rows = read_features(spark, path, CONTRACT_SCHEMA)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = T.StructType(
            list(CONTRACT_SCHEMA.fields) + [T.StructField("geometry", POINT), T.StructField("year", T.IntegerType())])
        return spark.createDataFrame([], empty).select(*CONTRACT_ORDER, "year")
    year = F.col("year") if "year" in rows.columns else F.regexp_extract("file", r"(\d{4})[^/\d]*$", 1)
    return rows.withColumn("geometry", parse_point()).select(*CONTRACT_ORDER, year.try_cast("int").alias("year"))
