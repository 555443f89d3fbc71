"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily.

The graph joins distinct vectors; equal vectors share a node, so that a vector repeated many times
can neither crowd its neighbourhood nor cut it off from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.session import written

DEGREE = 32
TREES, PLANES = 4, 24
BLOCK = 1_024
SAMPLE = 1_000
SEEDS = 64
# Nodes that the search keeps for a query. The width is the same at any table size: what a query costs
# then grows only with the number of steps to its neighbourhood.
BEAM = 120
# A round compares the neighbours of one part of all nodes at a time, to bound the space it takes.
TURNS = 2


def usable(vector: Column) -> Column:
    """Not null or zero, and all components present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double precision."""
    gaps = F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double"))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x))


def _nearest(edges: DataFrame, n: int, by: str = "node") -> DataFrame:
    """The n nearest distinct neighbours of each node. One shuffle serves both steps."""
    edges = edges.repartition(by).groupBy("node", "other").agg(F.min("d").alias("d"))
    rank = F.row_number().over(Window.partitionBy(by).orderBy("d", "node", "other"))
    return edges.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _distances(x: np.ndarray) -> np.ndarray:
    norms = (x * x).sum(axis=1)
    return np.sqrt(np.maximum(norms[:, None] + norms[None, :] - 2 * x @ x.T, 0))


def _first_edges(nodes: DataFrame, sample: np.ndarray) -> DataFrame:
    """Starting lists: nodes are sorted by the sides of random planes they lie on, in several
    random trees, and compared with the others of their block in each order."""
    rng = np.random.default_rng(11)
    planes = rng.normal(size=(TREES, sample.shape[1], PLANES))
    middle = np.stack([np.median(sample @ p, axis=0) for p in planes])
    place = 1 << np.arange(PLANES, dtype=np.int64)[::-1]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"])
            for tree in range(TREES):
                side = ((x @ planes[tree] > middle[tree]) * place).sum(axis=1)
                yield pa.record_batch({"place": pa.array(side + (tree << PLANES)), "node": batch["node"], "vector": batch["vector"]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def edges(table: pa.Table) -> pa.RecordBatch:
            node, d = np.asarray(table["node"]), _distances(_matrix(table["vector"].combine_chunks()))
            d[node[:, None] == node[None, :]] = np.inf
            n = min(DEGREE, len(node))
            near = np.argpartition(d, n - 1, axis=1)[:, :n]
            least = np.take_along_axis(d, near, axis=1).ravel()
            good = np.isfinite(least)
            return pa.record_batch({"node": np.repeat(node, n)[good], "other": node[near.ravel()][good], "d": least[good]})

        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            while table.num_rows >= 2 * BLOCK:
                yield edges(table.slice(0, BLOCK))
                table = table.slice(BLOCK)
            held = table.to_batches()
        if held:
            yield edges(pa.Table.from_batches(held))

    kind = nodes.schema["vector"].dataType.simpleString()
    coded = nodes.mapInArrow(code, f"place long, node long, vector {kind}")
    return coded.repartitionByRange("place", "node").sortWithinPartitions("place", "node").mapInArrow(compare, "node long, other long, d double")


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as one byte for each component, after the size of a step in four bytes."""
    for batch in batches:
        x = _matrix(batch["vector"])
        step = np.maximum(np.abs(x).max(axis=1, initial=0), 1e-300) / 127
        codes, steps = np.rint(x / step[:, None]).astype(np.int8), step.astype("<f4")
        yield pa.record_batch({"node": batch["node"], "short": pa.array([a.tobytes() + b.tobytes() for a, b in zip(steps, codes)], pa.binary())})


def _restored(short: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(short.to_pylist()), dtype=np.uint8).reshape(len(short), -1)
    return raw[:, 4:].view(np.int8) * np.ascontiguousarray(raw[:, :4]).view("<f4").astype(np.float64)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Introduce the neighbours of each node to each other. A pair is reported to an end that it
    brings nearer than the farthest neighbour that end has so far."""
    for batch in batches:
        out = []
        for group in batch["near"]:
            members = group.values
            if len(members) < 2:
                continue
            node, worst = np.asarray(members.field("other")), np.asarray(members.field("worst"))
            d = _distances(_restored(members.field("short")))
            d[node[:, None] == node[None, :]] = np.inf
            a, b = np.nonzero(d < worst[:, None])
            out.append((node[a], node[b], d[a, b]))
        if out:
            yield pa.record_batch(dict(zip(("node", "other", "d"), map(np.concatenate, zip(*out)))))


def _both_ways(edges: DataFrame, n: int) -> DataFrame:
    """Each node's neighbours, and the n nearest of the nodes that have it as a neighbour."""
    back = _nearest(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "d"), n)
    return edges.unionByName(back).distinct()


def neighbour_graph(nodes: DataFrame, rounds: int = 3) -> DataFrame:
    """Edges (node, other, d) from each node to DEGREE near ones, for `nodes` (node, vector).

    Each round of NN-descent compares the neighbours of every node with each other, by joining its
    edges both ways with the neighbours' vectors, and keeps the nearest. These comparisons use vectors
    shortened to a byte for each component. Thresholds of the starting order come from SAMPLE vectors;
    every node enters the graph.
    """
    sample = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"]
    if sample.empty:
        return nodes.sparkSession.createDataFrame([], "node long, other long, d double")
    edges = written(_nearest(_first_edges(nodes, np.stack(sample).astype(np.float64)), DEGREE), "edges")
    short = written(nodes.mapInArrow(_shortened, "node long, short binary"), "short_vectors")
    for _ in range(rounds):
        worst = edges.groupBy("node").agg(F.when(F.count("d") == DEGREE, F.max("d")).otherwise(float("inf")).alias("worst"))
        known = written(short.join(worst, "node"), "neighbours").withColumnRenamed("node", "other")
        near = written(_both_ways(edges, DEGREE).select("node", "other"), "both_ways")
        for turn in range(TURNS):
            these = near.filter(F.pmod(F.xxhash64("node"), F.lit(TURNS)) == turn).join(known, "other")
            met = these.groupBy("node").agg(F.collect_list(F.struct("other", "worst", "short")).alias("near")).select("near")
            found = met.mapInArrow(_compare_neighbours, "node long, other long, d double")
            edges = written(_nearest(edges.unionByName(found), DEGREE), "edges")
    return edges


def _linked(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node with its neighbours both ways and their shortened vectors, in one row."""
    links = written(_both_ways(edges, DEGREE).select("node", "other"), "links")
    short = written(nodes.mapInArrow(_shortened, "node long, short binary"), "short_vectors").withColumnRenamed("node", "other")
    turns = [links.filter(F.pmod(F.xxhash64("node"), F.lit(TURNS)) == turn) for turn in range(TURNS)]
    parts = [written(part.join(short, "other").groupBy("node").agg(F.collect_list(F.struct("other", "short")).alias("near")), "graph") for part in turns]
    return reduce(DataFrame.union, parts)


def _look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbours of each node that a query looks at, where nearer than the farthest node it keeps."""
    for whole in batches:
        for start in range(0, whole.num_rows, 256):  # a few megabytes of vectors at a time
            batch = whole.slice(start, 256)
            at = np.repeat(np.arange(batch.num_rows), np.asarray(pc.list_value_length(batch["near"])))
            members = batch["near"].flatten()
            d = np.sqrt(((_restored(members.field("short")) - _restored(batch["query"])[at]) ** 2).sum(axis=1))
            good = d < np.asarray(batch["worst"])[at]
            from_query = pa.array(at[good])
            yield pa.record_batch({"query_id": batch["query_id"].take(from_query), "query": batch["query"].take(from_query),
                                   "node": members.field("other").filter(pa.array(good)), "d": pa.array(d[good])})


def _nearest_seeds(seeds: pd.DataFrame, n: int = 4):
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, at = seeds["node"].to_numpy(), np.array(seeds["vector"].tolist(), dtype=np.float64)
        for batch in batches:
            for name, x in zip(batch["query_id"], _matrix(batch["query"])):
                d = np.sqrt(((at - x) ** 2).sum(axis=1))
                near = np.argsort(d)[:n]
                yield pa.record_batch({"query_id": pa.array([name.as_py()] * len(near)), "node": pa.array(node[near]), "d": pa.array(d[near])})
    return start


def near_vectors(vectors: DataFrame, queries: Column, k: int = 10, beam: int = BEAM,
                 vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row chosen by the condition `queries` on `vec_id`, its k nearest other rows.

    Returns query_id, rank (from 1), vec_id and score (the Euclidean distance in double precision on
    the given vectors), nearest first, ties to the smaller vec_id; fewer rows if there are fewer
    candidates. Search keeps the `beam` nearest nodes found so far for each query and looks at the
    neighbours of all of them, each node once, until none is left to look at. It starts from the query's
    own node and the nearest of SEEDS fixed nodes. A node's neighbours come with it in one row, with shortened
    vectors, so a query joins about as many rows as it keeps nodes; those it keeps are then measured exactly.

    Vectors that are null or zero, or hold null or non-finite components, take no part, nor do rows
    with a null id or a vector of another length than most. Of rows that repeat both id and vector
    one counts.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length["n"] if length else 0))
    nodes = written(rows.groupBy("vector").agg(F.min("vec_id").alias("node")).groupBy("node", "vector").agg(F.lit(1)).select("node", "vector"), "nodes")
    named = written(rows.join(nodes, "vector").select("vec_id", "node").distinct(), "vector_nodes")
    rank = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    members = named.withColumn("place", rank("node", "vec_id")).filter(F.col("place") <= k + 1).drop("place")

    graph = _linked(nodes, neighbour_graph(nodes))
    asked = written(named.filter(queries).join(nodes, "node").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "node"), "queries")

    seeds = nodes.orderBy(F.xxhash64("node")).limit(SEEDS).toPandas()
    starts = asked.select("query_id", "query").mapInArrow(_nearest_seeds(seeds), "query_id long, node long, d double")
    short = asked.select(F.col("query_id").alias("node"), F.col("query").alias("vector")).mapInArrow(_shortened, "node long, short binary")
    short = short.select(F.col("node").alias("query_id"), F.col("short").alias("query"))
    met = starts.union(asked.select("query_id", "node", F.lit(0.0))).join(short, "query_id").withColumn("done", F.lit(False))
    kept = Window.partitionBy("query_id")
    while True:
        met = met.repartition("query_id").groupBy("query_id", "query", "node").agg(F.min("d").alias("d"), F.bool_or("done").alias("done"))
        best = met.withColumn("place", rank("query_id", "d", "node")).filter(F.col("place") <= beam)
        full = F.when(F.count("d").over(kept) == beam, F.max("d").over(kept)).otherwise(float("inf"))
        found = written(best.withColumn("worst", full).drop("place"), "beam")
        if found.filter("not done").isEmpty():
            break
        fresh = found.filter("not done").join(graph, "node").select("query_id", "query", "worst", "near").mapInArrow(
            _look_around, "query_id long, query binary, node long, d double")
        met = found.drop("worst").withColumn("done", F.lit(True)).unionByName(fresh.withColumn("done", F.lit(False)))

    measured = found.select("query_id", "node").join(nodes, "node").join(asked.select("query_id", "query"), "query_id").select(
        "query_id", "node", distance(F.col("query"), F.col("vector")).alias("d"))
    near = measured.join(members, "node").filter("vec_id <> query_id").withColumn("rank", rank("query_id", "d", "vec_id"))
    return near.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("d").alias("score"))
