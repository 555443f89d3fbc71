"""Spatial joins written as grid-keyed equi-joins plus exact tests in column maths.

Catalyst plans a join on a geometric predicate as a nested loop. These operators instead give
both sides integer grid-cell keys, so Spark runs an ordinary hash join, and apply the exact test
afterwards:

* point in polygon: polygon edges are filed under every cell of their horizontal band that lies
  left of the edge inside the feature's bounding box. A point only needs its own cell's edges to
  run the even-odd test, so each point joins exactly one index row and no shuffle of the points
  is needed when the (fixed-size) index is broadcast.
* nearest line: line edges are filed under every cell touched by their bounding box grown by a
  radius r. A point joins its own cell, and any edge under r away is guaranteed to be there.
  Points with nothing under r search a pyramid of tiles from coarse to fine. Each tile has the box
  of its edges and their outermost vertices: the nearest vertex bounds a point's distance, and
  only tiles whose box lies within that bound are opened at the next level. A point far from all
  lines so opens a few tiles a level, however many there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blockwatch.functions import geometry as G
from blockwatch.operators.sizing import broadcast_if_light, broadcast_if_small
from blockwatch.session import written

# Grid cell size for the polygon index, in projected units (feet).
POLYGON_CELL = 2000.0
# Distances closer than this count as ties, broken by the lower line id.
TIE_TOLERANCE = 1e-6
# Side of the finest tiles of the edge pyramid, in projected units, and how many of them, each way,
# make a tile of the next level.
EDGE_TILE = 2000.0
TILE_FANOUT = 4


def polygon_edges(polygons: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per polygon edge, over every ring of every part: keys + ax, ay, bx, by."""
    rings = polygons.select(*keys, F.explode(F.flatten(F.col(geometry))).alias("ring"))
    return rings.select(*keys, F.explode(G.ring_edges("ring")).alias("e")).select(*keys, "e.*")


def polygon_index(polygons: DataFrame, keys: list[str], geometry: str = "geometry",
                  cell: float = POLYGON_CELL) -> DataFrame:
    """Cell-keyed polygon index: (cx, cy, candidates array<struct<keys..., edges>>).

    An edge is filed under cell (cx, cy) when its y-range meets the cell's band and it reaches
    the cell's left side, within the feature's bounding box. A feature containing a point always
    has such an edge in the point's cell, so the candidate list is complete.
    """
    edges = polygon_edges(polygons, keys, geometry)
    fminx = F.min("ax").over(Window.partitionBy(*keys))
    g = F.lit(cell)
    filed = (
        edges.withColumn("fminx", fminx)
        .withColumn("cy", F.explode(F.sequence(
            F.floor(F.least("ay", "by") / g), F.floor(F.greatest("ay", "by") / g))))
        .withColumn("cx", F.explode(F.sequence(
            F.floor(F.col("fminx") / g), F.floor(F.greatest("ax", "bx") / g))))
    )
    per_feature = filed.groupBy("cx", "cy", *keys).agg(
        F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"))
    return per_feature.groupBy("cx", "cy").agg(
        F.collect_list(F.struct(*keys, "edges")).alias("candidates"))


def locate_points(points: DataFrame, index: DataFrame, x: str, y: str,
                  cell: float = POLYGON_CELL) -> DataFrame:
    """Attach `hits`: the index candidates that strictly contain (x, y), without their edges.

    Points with a null coordinate, or outside every indexed cell, get an empty array. The point
    side is never shuffled when the index (weighed by the edges it carries) is small enough to
    broadcast; beyond that the join shuffles both sides on the cell.
    """
    g = F.lit(cell)
    keyed = points.withColumn("__cx", F.floor(F.col(x) / g)).withColumn("__cy", F.floor(F.col(y) / g))
    # Weighed by the edges each cell carries, so a detailed boundary set falls back to a shuffle.
    edges_carried = F.aggregate("candidates", F.lit(1), lambda n, c: n + F.size(c["edges"]))
    idx = broadcast_if_light(index.withColumnRenamed("cx", "__cx").withColumnRenamed("cy", "__cy"),
                             edges_carried)
    joined = keyed.join(idx, ["__cx", "__cy"], "left")
    px, py = F.col(x), F.col(y)
    cand_fields = [f.name for f in index.schema["candidates"].dataType.elementType.fields if f.name != "edges"]
    hits = F.transform(
        F.filter(F.coalesce("candidates", F.array()), lambda c: G.strictly_inside(px, py, c["edges"])),
        lambda c: F.struct(*[c[k].alias(k) for k in cand_fields]),
    )
    return joined.withColumn("hits", hits).drop("__cx", "__cy", "candidates")


def first_hit_label(layer: str, hits: str = "hits", order: str = "feature_id", value: str = "label"):
    """The value of the lowest-`order` hit of one layer, or null."""
    chosen = F.array_min(F.transform(
        F.filter(F.col(hits), lambda h: h["layer"] == F.lit(layer)),
        lambda h: F.struct(h[order].alias("o"), h[value].alias("v")),
    ))
    return chosen["v"]


# ---------------------------------------------------------------- nearest line search

def line_edge_rows(lines: DataFrame, line_id: str, geometry: str = "geometry") -> DataFrame:
    """One row per polyline edge: line id + ax, ay, bx, by."""
    return lines.select(F.col(line_id).alias("line_id"), F.explode(G.line_edges(geometry)).alias("e")) \
        .select("line_id", "e.*")


def _file_by_cell(rows: DataFrame, x0, x1, y0, y1, radius: float, cell: float) -> DataFrame:
    """One row per grid cell touched by the box [x0, x1] x [y0, y1] grown by `radius`."""
    g, r = F.lit(cell), F.lit(radius)
    return (
        rows.withColumn("cx", F.explode(F.sequence(F.floor((x0 - r) / g), F.floor((x1 + r) / g))))
        .withColumn("cy", F.explode(F.sequence(F.floor((y0 - r) / g), F.floor((y1 + r) / g))))
    )


def _edges_by_cell(edges: DataFrame, radius: float, cell: float) -> DataFrame:
    return _file_by_cell(edges, F.least("ax", "bx"), F.greatest("ax", "bx"),
                         F.least("ay", "by"), F.greatest("ay", "by"), radius, cell)


def pairs_within(locations: DataFrame, edges: DataFrame, radius: float) -> DataFrame:
    """(x, y, line_id, distance) for every location and line closer than `radius`.

    `locations` holds distinct (x, y). Each line keeps its closest edge.
    """
    cell = 2.0 * radius
    filed = broadcast_if_small(_edges_by_cell(edges, radius, cell))
    points = locations.withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell))
    return _line_distances(points.join(filed, ["cx", "cy"]), radius)


def _line_distances(met: DataFrame, under: float = math.inf) -> DataFrame:
    """(x, y, line_id, distance) from rows of a location and an edge: each line's closest edge."""
    edge = F.struct("ax", "ay", "bx", "by")
    return met.select("x", "y", "line_id", G.segment_distance(F.col("x"), F.col("y"), edge).alias("distance")) \
        .where(F.col("distance") < under).groupBy("x", "y", "line_id").agg(F.min("distance").alias("distance"))


def tile_edges(edges: DataFrame, tile: float = EDGE_TILE) -> DataFrame:
    """Edges keyed by the tile (tx, ty) that holds their midpoint."""
    return edges.withColumn("tx", F.floor((F.col("ax") + F.col("bx")) / 2 / tile)) \
        .withColumn("ty", F.floor((F.col("ay") + F.col("by")) / 2 / tile))


def _merge_tiles(tiles: DataFrame) -> DataFrame:
    """One row per (tx, ty): the box (x0, x1, y0, y1) around all its rows, and for each side of the
    box where a vertex touches it (at_x0 is the y of a vertex on x0, at_y0 the x of one on y0)."""
    return tiles.groupBy("tx", "ty").agg(
        *[pick(side).alias(side) for side, pick in (("x0", F.min), ("x1", F.max), ("y0", F.min), ("y1", F.max))],
        *[pick(f"at_{side}", side).alias(f"at_{side}")
          for side, pick in (("x0", F.min_by), ("x1", F.max_by), ("y0", F.min_by), ("y1", F.max_by))])


def tile_pyramid(keyed_edges: DataFrame, height: int) -> list[DataFrame]:
    """Tiles of `height` levels, the finest first; a tile covers TILE_FANOUT x TILE_FANOUT of the level below."""
    first_x, first_y = F.col("ax") <= F.col("bx"), F.col("ay") <= F.col("by")
    level = keyed_edges.select(
        "tx", "ty", F.least("ax", "bx").alias("x0"), F.greatest("ax", "bx").alias("x1"),
        F.least("ay", "by").alias("y0"), F.greatest("ay", "by").alias("y1"),
        F.when(first_x, F.col("ay")).otherwise(F.col("by")).alias("at_x0"),
        F.when(first_x, F.col("by")).otherwise(F.col("ay")).alias("at_x1"),
        F.when(first_y, F.col("ax")).otherwise(F.col("bx")).alias("at_y0"),
        F.when(first_y, F.col("bx")).otherwise(F.col("ax")).alias("at_y1"))
    levels = []
    for _ in range(height):
        levels.append(_merge_tiles(level))
        level = levels[-1].withColumn("tx", F.floor(F.col("tx") / TILE_FANOUT)).withColumn("ty", F.floor(F.col("ty") / TILE_FANOUT))
    return levels


def _tops(low: float, high: float, height: int) -> range:
    """Indexes, `height` levels above the finest tiles, that cover low to high on one axis."""
    size = TILE_FANOUT**height
    return range(math.floor(low / EDGE_TILE) // size, math.floor(high / EDGE_TILE) // size + 1)


def open_tiles(locations: DataFrame, pyramid: list[DataFrame], tops: list[tuple[int, int]]) -> DataFrame:
    """(x, y, tx, ty): the finest tiles that can hold the line nearest to each location.

    The search starts at the tiles `tops` above the coarsest level. At each level a location meets the
    tiles inside those it has open, and keeps the ones whose box is no farther than the nearest vertex.
    """
    x, y = F.col("x"), F.col("y")
    opened = locations.select("x", "y", F.explode(F.array(*[
        F.struct(F.lit(a).cast("long").alias("px"), F.lit(b).cast("long").alias("py")) for a, b in tops])).alias("t")).select("x", "y", "t.*")
    gap = F.hypot(F.greatest(F.col("x0") - x, x - F.col("x1"), F.lit(0.0)), F.greatest(F.col("y0") - y, y - F.col("y1"), F.lit(0.0)))
    vertex = F.least(*[F.hypot(F.col(side) - x, F.col(f"at_{side}") - y) for side in ("x0", "x1")],
                     *[F.hypot(F.col(f"at_{side}") - x, F.col(side) - y) for side in ("y0", "y1")])
    for level in reversed(pyramid):
        inside = level.withColumn("px", F.floor(F.col("tx") / TILE_FANOUT)).withColumn("py", F.floor(F.col("ty") / TILE_FANOUT))
        met = opened.join(broadcast_if_small(inside), ["px", "py"]).select("x", "y", "tx", "ty", gap.alias("gap"), vertex.alias("vertex"))
        # Far away, rounding moves distances by more than the tolerance.
        bound = F.col("vertex") * (1 + 1e-12) + TIE_TOLERANCE
        opened = met.groupBy("x", "y").agg(F.min("vertex").alias("vertex"), F.collect_list(F.struct("tx", "ty", "gap")).alias("tiles")) \
            .select("x", "y", F.explode(F.filter("tiles", lambda t: t["gap"] <= bound)).alias("t")) \
            .select("x", "y", F.col("t.tx").alias("px"), F.col("t.ty").alias("py"))
    return opened.withColumnsRenamed({"px": "tx", "py": "ty"})


def closest(pairs: DataFrame) -> DataFrame:
    """Per (x, y): the least distance, and the lowest line id among lines within tolerance of it.

    One grouped pass: each location's (distance, line) candidates, at most one per line in
    range, are gathered and resolved in the row.
    """
    grouped = pairs.groupBy("x", "y").agg(
        F.min("distance").alias("distance"),
        F.collect_list(F.struct("distance", "line_id")).alias("__c"))
    tied = F.filter("__c", lambda c: c["distance"] <= F.col("distance") + F.lit(TIE_TOLERANCE))
    return grouped.select("x", "y", F.array_min(F.transform(tied, lambda c: c["line_id"])).alias("line_id"),
                          "distance")


def nearest_line(locations: DataFrame, edges: DataFrame, radius: float = 800.0) -> DataFrame:
    """Exact nearest line at any distance for each distinct (x, y): (x, y, line_id, distance).

    Locations with a line under `radius` are settled by one grid join; every closer edge is filed in
    their cell, so the match is the nearest of all. The others search the tile pyramid. The radius only
    sets how many go which way, never the answer. Locations with a null or non-finite coordinate are
    left out; with no edges at all, nothing is returned. The result is stored, so that the plans of later
    steps stay small and a long-running stream keeps none of its batches in memory.
    """
    box = edges.agg(
        F.min(F.least("ax", "bx")).alias("x0"), F.max(F.greatest("ax", "bx")).alias("x1"),
        F.min(F.least("ay", "by")).alias("y0"), F.max(F.greatest("ay", "by")).alias("y1"),
    ).first()
    if box["x0"] is None:
        return locations.sparkSession.createDataFrame([], "x double, y double, line_id bigint, distance double")
    height = 0
    while max(len(_tops(box["x0"], box["x1"], height)), len(_tops(box["y0"], box["y1"], height))) > 2:
        height += 1
    tops = [(a, b) for a in _tops(box["x0"], box["x1"], height) for b in _tops(box["y0"], box["y1"], height)]

    finite = (F.abs("x") < 1e300) & (F.abs("y") < 1e300)
    usable = locations.select("x", "y").where(finite)
    near = written(closest(pairs_within(usable, edges, radius)), "near_lines")
    keyed = tile_edges(edges)
    tiles = open_tiles(usable.join(near, ["x", "y"], "left_anti"), tile_pyramid(keyed, height), tops)
    far = closest(_line_distances(tiles.join(broadcast_if_small(keyed), ["tx", "ty"])))
    return near.unionByName(written(far, "far_lines"))
