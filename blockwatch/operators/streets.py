"""Street blocks: name network segments, roll them up into hundred-blocks, sew each block's
segments into its longest continuous line, and number the blocks."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blockwatch.functions import clean as C
from blockwatch.functions import geometry as G
from blockwatch.operators.ordering import global_position

BLOCK_KEYS = ["street_name", "block_number"]


def street_directory(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Every network segment with its centerline's street name and hundred-block number.

    A left join on the unique segment id: no network row is dropped or multiplied.
    """
    names = centerlines.select(
        "seg_id", F.col("stname").alias("street_name"), C.hundred_block("l_f_add").alias("block_number"))
    return network.select("seg_id", "length", "geometry").join(names, "seg_id", "left") \
        .select("seg_id", "street_name", "block_number", "length", "geometry")


def named_segments(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("street_name").isNotNull() & F.col("block_number").isNotNull())


def block_rollup(directory: DataFrame) -> DataFrame:
    """Summed network length and segment count per (street_name, block_number)."""
    return named_segments(directory).groupBy(*BLOCK_KEYS).agg(
        F.sum("length").alias("length"), F.count(F.lit(1)).alias("segments"))


# ---------------------------------------------------------------- longest chain

def _sew(segments: list[list[tuple[float, float]]]) -> list[list[tuple[float, float]]]:
    """Join lines end to end wherever exactly two line ends share a vertex, ignoring direction.

    Ends where one, three or more lines meet stay ends, so the pieces are paths or closed loops.
    """
    ends: dict[tuple[float, float], list[tuple[int, int]]] = {}
    for i, pts in enumerate(segments):
        ends.setdefault(pts[0], []).append((i, 0))
        ends.setdefault(pts[-1], []).append((i, 1))
    link: dict[tuple[int, int], tuple[int, int]] = {}
    for incidences in ends.values():
        if len(incidences) == 2:
            a, b = incidences
            link[a] = b
            link[b] = a

    def oriented(i: int, start_end: int) -> list[tuple[float, float]]:
        pts = segments[i]
        return list(pts) if start_end == 0 else list(reversed(pts))

    seen: set[int] = set()
    pieces = []
    for i in range(len(segments)):
        if i in seen:
            continue
        cur, end = i, 0
        while True:
            nxt = link.get((cur, end))
            if nxt is None:
                break
            j, e = nxt
            if j == i:
                cur, end = i, 0
                break
            cur, end = j, 1 - e
        start = cur
        coords = oriented(cur, end)
        seen.add(cur)
        at = (cur, 1 - end)
        while True:
            nxt = link.get(at)
            if nxt is None or nxt[0] == start:
                break
            j, e = nxt
            if j in seen:
                break
            coords.extend(oriented(j, e)[1:])
            seen.add(j)
            at = (j, 1 - e)
        pieces.append(coords)
    return pieces


def _length(coords: list[tuple[float, float]]) -> float:
    return sum(math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(coords, coords[1:]))


def longest_piece(segments: list[list[tuple[float, float]]]) -> tuple[list[tuple[float, float]], float]:
    """The longest sewn line; equal lengths go to the line with the smallest end vertex."""
    best = None
    for coords in _sew(segments):
        length = _length(coords)
        key = (-round(length, 6), min(coords[0], coords[-1]))
        if best is None or key < best[0]:
            best = (key, coords, length)
    return best[1], best[2]


CHAIN_SCHEMA = T.StructType([
    T.StructField("street_name", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("coords", T.StringType()),
    T.StructField("chain_length", T.DoubleType()),
])


def _chain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sew every block of each Arrow batch; lines travel as JSON text of [[x, y], ...] lists."""
    for pdf in batches:
        coords_out, lengths = [], []
        for text in pdf["lines"]:
            segs = [[(float(x), float(y)) for x, y in line] for line in json.loads(text)]
            coords, length = longest_piece([s for s in segs if s])
            coords_out.append(json.dumps([[x, y] for x, y in coords]))
            lengths.append(length)
        yield pd.DataFrame({
            "street_name": pdf["street_name"], "block_number": pdf["block_number"],
            "coords": coords_out, "chain_length": lengths,
        })


def longest_chain(directory: DataFrame) -> DataFrame:
    """Per block, the longest line formed by sewing its network segments together.

    One-segment blocks (most of them) stay in the JVM. Multi-segment blocks are gathered into one
    row each (a block is a few segments of one street) and sewn in Arrow batches of many blocks
    per Python call.
    """
    segs = named_segments(directory).where(F.size("geometry") > 0)
    counted = segs.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*BLOCK_KEYS)))
    single = counted.where(F.col("__n") == 1).select(
        *BLOCK_KEYS, "geometry", G.line_length("geometry").alias("chain_length"))
    as_pairs = F.transform("geometry", lambda v: F.array(v["x"], v["y"]))
    multi = counted.where(F.col("__n") > 1).groupBy(*BLOCK_KEYS).agg(
        F.to_json(F.collect_list(as_pairs)).alias("lines"))
    sewn = multi.mapInPandas(_chain_batches, CHAIN_SCHEMA).select(
        *BLOCK_KEYS,
        F.transform(F.from_json("coords", "array<array<double>>"),
                    lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))).alias("geometry"),
        "chain_length",
    )
    return single.unionByName(sewn)


# ---------------------------------------------------------------- block ids

def block_ids(blocks: DataFrame) -> DataFrame:
    """0-based dense block ids in (street_name binary order, block_number) order."""
    return global_position(blocks, "street_name", "block_number", name="__pos") \
        .withColumn("segment_id", (F.col("__pos") - 1).cast("long")).drop("__pos")


def street_blocks(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """One row per named hundred-block: id, name, number, longest-chain geometry, summed length."""
    directory = street_directory(network, centerlines)
    rollup = block_rollup(directory)
    chains = longest_chain(directory).select(*BLOCK_KEYS, "geometry")
    ids = block_ids(rollup.select(*BLOCK_KEYS))
    return rollup.join(chains, BLOCK_KEYS, "left").join(ids, BLOCK_KEYS) \
        .select("segment_id", *BLOCK_KEYS, "geometry", "length")
