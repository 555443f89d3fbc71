"""A Merkle tree over a table: one digest for all of it, and a short proof for each row.

Rows form one tree for each value of a column, in order of their id, and the roots of these trees
form the last tree. While a run of nodes has more than one, every two become one node, the digest of
both; the last one of an odd run becomes the digest of itself alone.

Trees are cut into blocks of 2**HEIGHT neighbours. Each block is reduced on its own, and so are the
blocks' roots, level by level, until every tree has one root. On the way back down, each block's nodes
meet the outer nodes that their proofs need, so that one task finishes the proofs of a block.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.session import written

HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A step of a proof: the sibling's digest after the side it stands on. A node without one has ALONE.
LEFT, RIGHT, ALONE = "<", ">", "-"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text; a null is a hyphen."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def reduced(nodes: list[str], height: int) -> list[list[str]]:
    """All levels from `nodes` up, `height` of them above it."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[k:k + 2])) for k in range(0, len(below), 2)])
    return levels


def steps(levels: list[list[str]], place: int) -> str:
    """The proof of one node within its block."""
    found = []
    for level in levels[:-1]:
        other = place ^ 1
        found.append((LEFT if other < place else RIGHT) + level[other] if other < len(level) else ALONE)
        place >>= 1
    return "".join(found)


def folded(node: str, proof: str) -> tuple[str, str]:
    """The root that follows from a node and its proof, and the digest of the proof's siblings."""
    at, siblings = 0, []
    while at < len(proof):
        side, other = proof[at], ""
        if side != ALONE:
            other = proof[at + 1:at + 65]
            siblings.append(other)
        node = digest(other + node if side == LEFT else node + other)
        at += 1 + len(other)
    return node, digest("".join(siblings))


def _reduce(block: pd.DataFrame) -> pd.DataFrame:
    """A block's root, which is the node at the block's number one block level up."""
    nodes, height = block.sort_values("place")["digest"].tolist(), int(block["height"].iloc[0])
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "digest": reduced(nodes, height)[-1]})


def _descend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Join the proofs inside a block to the outer part that all its nodes share."""
    block = block.sort_values("place")
    levels = reduced(block["digest"].tolist(), int(block["height"].iloc[0]))
    return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                         "proof": [steps(levels, k) + outer["proof"].iloc[0] for k in range(len(block))]})


def _finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """`_descend` for leaves: also fold each leaf's current digest along its proof."""
    proofs = _descend(leaves, outer)["proof"]
    leaves = leaves.sort_values("place")
    ends = [folded(now, proof) for now, proof in zip(leaves["current"], proofs)]
    return pd.DataFrame({"doc_id": leaves["doc_id"].to_numpy(), "leaf": leaves["digest"].to_numpy(), "tree": leaves["tree"].to_numpy(), "proof": proofs.to_numpy(),
                         "proof_sha256": [p for _, p in ends], "folded_root": [r for r, _ in ends]})


def _numbered(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their tree's number and their place in it, and the trees (name, tree, n).

    Rows are range-sorted and written. Places then follow from the number of rows of each tree in each
    written partition, a table of one row for each partition and tree.
    """
    ordered = leaves.orderBy(F.col("name").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "digest")
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "leaves")
    runs = ordered.groupBy("name", "part").agg(F.count("at").alias("n"), F.min("at").alias("first"))
    trees = runs.groupBy("name").agg(F.sum("n").alias("n"))
    trees = written(trees.withColumn("tree", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_first())) - 1), "trees")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.withColumn("before", before).drop("n").alias("s").join(trees.alias("t"), F.col("s.name").eqNullSafe(F.col("t.name")))
    starts = starts.select("s.name", "s.part", "s.first", "s.before", "t.tree")
    placed = ordered.alias("l").join(starts.alias("s"), (F.col("l.part") == F.col("s.part")) & F.col("l.name").eqNullSafe(F.col("s.name")))
    # Ids travel as text: in pandas a null would turn a block's ids into floats.
    return placed.select(F.col("l.doc_id").cast("string").alias("doc_id"), "l.digest", "l.current", "s.tree", (F.col("l.at") - F.col("s.first") + F.col("s.before")).alias("place")), trees


def _raised(nodes: DataFrame, sizes: DataFrame, level: int) -> DataFrame:
    """Add `height`: how many levels a node's block is reduced by. That is HEIGHT, or less in a tree's
    last block level, where one root must remain."""
    whole = F.when(F.col("n") > 1, F.char_length(F.bin(F.col("n") - 1))).otherwise(0)
    height = F.greatest(F.lit(0), F.least(F.lit(HEIGHT), whole - level * HEIGHT))
    return nodes.join(sizes.select("tree", height.cast("int").alias("height")), "tree")


def merkle_manifest(docs: DataFrame, current: Mapping[str, Column] | None = None, fields: tuple[str, ...] = FIELDS,
                    tree: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """The manifest of a table, with a check of each row's current values against it.

    `current` gives the columns that may have changed since the manifest was made, as they are now. A
    row's values as they are now, folded along its proof, lead to the root only if none has changed.

    Returns one row per input row: doc_id, leaf (the digest of its `fields`), proof (siblings from the
    leaf up, each after the side it stands on, a hyphen where a node has none), subroot (of the rows
    with its value of `tree`), root, proof_sha256 (of the siblings alone) and folded_root.

    Trees are in order of their names' bytes, null first. In a tree, null ids come first, and rows that
    repeat an id are in order of their digests. Texts are digested where they are read; only digests
    are shuffled. The number of trees may be large, but each has a row in a table sorted by one task.
    """
    now = current or {}
    leaves = docs.select(F.col(tree).cast("string").alias("name"), F.col(doc_id).cast("long").alias("doc_id"),
                         leaf_digest(*[F.col(c) for c in fields]).alias("digest"),
                         leaf_digest(*[now.get(c, F.col(c)) for c in fields]).alias("current"))
    leaves, trees = _numbered(written(leaves, "digests"))

    def climb(nodes: DataFrame, sizes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Nodes of every block level with their heights, and one root for each tree."""
        levels = []
        most = sizes.agg(F.max("n")).first()[0] or 0
        while not levels or most > 1:
            levels.append(written(_raised(nodes, sizes, len(levels)).withColumn("block", F.shiftright("place", HEIGHT)), "nodes"))
            nodes = levels[-1].select("tree", "place", "block", "height", "digest").groupBy("tree", "block").applyInPandas(
                _reduce, "tree int, place long, digest string")
            most = -(-most >> HEIGHT) if most > 1 << HEIGHT else 1
        return levels, written(nodes, "roots")

    def descend(levels: list[DataFrame], outer: DataFrame, finish, schema: str) -> DataFrame:
        """Proofs of the lowest level's nodes; `outer` (tree, block, proof) belongs to the trees' roots."""
        for k, level in reversed(list(enumerate(levels))):
            last = k == 0
            outer = level.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
                finish if last else _descend, schema if last else "tree int, place long, proof string")
            outer = outer if last else written(outer.withColumnRenamed("place", "block"), "proofs")
        return outer

    inner, subroots = climb(leaves, trees)
    crown = subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), "digest")
    upper, root = climb(crown, trees.agg(F.lit(0).alias("tree"), F.count("tree").alias("n")))
    start = root.select("tree", F.lit(0).cast("long").alias("block"), F.lit("").alias("proof"))
    proofs = written(descend(upper, start, _descend, "tree int, place long, proof string"), "proofs")
    outer = proofs.select(F.col("place").cast("int").alias("tree"), F.lit(0).cast("long").alias("block"), "proof")
    found = descend(inner, outer, _finish, "doc_id string, leaf string, tree int, proof string, proof_sha256 string, folded_root string")
    top = root.first()  # one row, or none for an empty table
    return found.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("doc_id").cast("long").alias("doc_id"), "leaf", "proof", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"),
        "proof_sha256", "folded_root")
