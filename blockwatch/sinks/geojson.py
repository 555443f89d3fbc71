"""GeoJSON FeatureCollections: one per year of victims, one per boundary layer, one for blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.sinks.wrapped import write_wrapped

FC_OPEN = '{"type":"FeatureCollection","features":[\n'
FC_CLOSE = "\n]}"


def point_json(pt) -> Column:
    """A Point geometry object as JSON text, or 'null'."""
    pt = F.col(pt) if isinstance(pt, str) else pt
    return F.when(pt.isNull(), F.lit("null")).otherwise(F.to_json(F.struct(
        F.lit("Point").alias("type"), F.array(pt["x"], pt["y"]).alias("coordinates"))))


def line_json(line) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.isNull(), F.lit("null")).otherwise(F.to_json(F.struct(
        F.lit("LineString").alias("type"),
        F.transform(line, lambda v: F.array(v["x"], v["y"])).alias("coordinates"))))


def polygon_json(poly) -> Column:
    """Polygon for one part, MultiPolygon for several; rings as stored."""
    poly = F.col(poly) if isinstance(poly, str) else poly
    coords = F.transform(poly, lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"]))))
    single = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.get(coords, 0).alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))
    return F.when(poly.isNull(), F.lit("null")).when(F.size(poly) == 1, single).otherwise(multi)


def feature_json(properties: list[str | Column], geometry_json: Column) -> Column:
    """A Feature as JSON text; null properties are written as null, not omitted."""
    props = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'), geometry_json,
                    F.lit("}"))


def write_collections(df: DataFrame, path: str, key: str | None, order: list[Column],
                      properties: list[str | Column], geometry_json: Column,
                      compression: str | None = None) -> None:
    """One FeatureCollection file per value of `key`, features in `order`, one per line."""
    write_wrapped(df, path, key, order, feature_json(properties, geometry_json), FC_OPEN, FC_CLOSE, compression)


def parse_polygon(geometry_type, coordinates) -> Column:
    """Raw Polygon or MultiPolygon coordinates text as parts, rings and vertices."""
    geometry_type = F.col(geometry_type) if isinstance(geometry_type, str) else geometry_type
    multi = F.from_json(coordinates, "array<array<array<array<double>>>>")
    single = F.from_json(coordinates, "array<array<array<double>>>")
    parts = F.when(geometry_type == "Polygon", F.array(single)).when(geometry_type == "MultiPolygon", multi)
    return F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))
