"""Declared schemas for the input tables, and a reader that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

CASE = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("docket_number", "dc_number", "otn", "filing_date", "status", "court_office")
    ]
)
CASE_FIELDS = [f.name for f in CASE.fields]


_SIMPLE = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(), "point": POINT,
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from 'name type, ...' text (types: bigint, int, string, double, boolean,
    timestamp_ntz, point), built without a running session."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _SIMPLE[kind]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "shooting_victims": _schema(
        "cartodb_id bigint, objectid bigint, year int, dc_key string, code string, date_ string, "
        "time string, race string, sex string, age string, wound string, officer_involved string, "
        "location string, latino int, point_x double, point_y double, inside int, outside int, "
        "fatal int, geometry point"
    ),
    "crime_incidents": _schema(
        "cartodb_id bigint, objectid bigint, dc_dist string, psa string, "
        "dispatch_date_time timestamp_ntz, dc_key string, location_block string, ucr_general string, "
        "text_general_code string, geometry point"
    ),
    "published_victims": _schema(
        "dc_key string, race string, sex string, fatal boolean, date string, age_group string, "
        "has_court_case boolean, age double, geometry point, street_name string, "
        "block_number double, zip_code string, council_district string, police_district string, "
        "neighborhood string, school_name string, house_district string, senate_district string, "
        "segment_id string, year int"
    ),
    "court_lookups": T.StructType(
        [
            T.StructField("lookup_id", T.LongType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("dc_key", T.StringType()),
            T.StructField("looked_up_at", T.TimestampNTZType()),
            T.StructField("cases", T.ArrayType(CASE)),
        ]
    ),
    "stat_pages": _schema(
        "page_id bigint, series string, fetched_at timestamp_ntz, html string, api_total bigint"
    ),
    "homicide_ledger": _schema("series string, date string, total bigint"),
    "city_limits": T.StructType(
        [
            T.StructField("objectid", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("geometry", POLYGON),
        ]
    ),
    "area_boundaries": T.StructType(
        [
            T.StructField("feature_id", T.LongType()),
            T.StructField("layer", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("geometry", POLYGON),
        ]
    ),
    "street_centerlines": T.StructType(
        [
            T.StructField("seg_id", T.LongType()),
            T.StructField("stname", T.StringType()),
            T.StructField("l_f_add", T.LongType()),
            T.StructField("l_t_add", T.LongType()),
            T.StructField("r_f_add", T.LongType()),
            T.StructField("r_t_add", T.LongType()),
            T.StructField("road_class", T.IntegerType()),
            T.StructField("geometry", LINE),
        ]
    ),
    "area_populations": _schema("layer string, label string, population bigint"),
    "street_network": T.StructType(
        [
            T.StructField("seg_id", T.LongType()),
            T.StructField("objectid", T.LongType()),
            T.StructField("network", T.StringType()),
            T.StructField("responsibi", T.StringType()),
            T.StructField("length", T.DoubleType()),
            T.StructField("geometry", LINE),
        ]
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to every table of one data set folder by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
