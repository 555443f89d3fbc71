"""Map layers: the street-block layer and the seven boundary layers, in lon/lat GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.functions import geometry as G
from blockwatch.sinks import geojson as GJ


def block_layer(blocks: DataFrame) -> DataFrame:
    """Blocks with a text id and their longest chain in lon/lat; length is not exported."""
    return blocks.select(
        F.col("segment_id").cast("string").alias("segment_id"), "street_name", "block_number",
        G.project_line("geometry", inverse=True).alias("geometry"))


def write_block_layer(layer: DataFrame, path: str) -> None:
    GJ.write_collections(layer, path, None, [F.col("segment_id").cast("long")],
                         ["segment_id", "street_name", "block_number"], GJ.line_json("geometry"))


def boundary_layers(area_boundaries: DataFrame) -> DataFrame:
    """(layer, id text, name normalised, geometry lon/lat as stored)."""
    return area_boundaries.select(
        "layer", F.col("feature_id").cast("string").alias("id"),
        C.normalised_label("layer", "label").alias("name"), "geometry")


def write_boundary_layers(layers: DataFrame, path: str) -> None:
    """One FeatureCollection per layer (folders layer=<name>)."""
    GJ.write_collections(layers, path, "layer", [F.col("id").cast("long"), F.col("id")], ["id", "name"],
                         GJ.polygon_json("geometry"))
