"""Join documents whose word shingles have a high Jaccard similarity.

Candidates come from MinHash bands. Each candidate pair's MinHash values are then compared a few
at a time, and the pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. The rest are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.operators.components import connected_components
from blockwatch.session import written
from blockwatch.llm.text_arrays import mixed, shingle_hashes, slices
from blockwatch.llm.token_ids import encoder

BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
STEP = 20
# A cell of a large bucket or class takes about this many texts, or this many bytes of text, from each of two blocks.
CELL = 2_000
CELL_BYTES = 16 << 20
# Bucket heads that a text is first compared with, of the up to BANDS that it has.
HEADS = 4
_RNG = np.random.default_rng(7)
_FLIP = _RNG.integers(0, 2**64, HASHES, dtype=np.uint64)
_TIMES = _RNG.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)


@lru_cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each number n of compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior on the similarity s and m matches in n, P(s >= t) is the chance of at
    most m successes in n + 1 trials of probability t.
    """
    fewest = []
    for n in range(HASHES + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return tuple(fewest)


def surviving(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two aligned signature matrices that stay likely to reach the threshold, and how many
    of their values match. Values are compared STEP at a time, only for pairs still in play."""
    fewest = fewest_matches(threshold, tolerance)
    rows = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for n in range(0, HASHES, STEP):
        matches = matches + (left[rows, n:n + STEP] == right[rows, n:n + STEP]).sum(axis=1)
        keep = matches >= fewest[min(n + STEP, HASHES)]
        rows, matches = rows[keep], matches[keep]
    return rows, matches


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder.cache_clear()  # a process that counted tokens before needs its words no longer
    for batch in slices(batches, "text", 1 << 20):
        shingles, begin, words, first = shingle_hashes(batch["text"])
        full = np.flatnonzero(np.diff(begin))
        signature = np.empty((len(full), HASHES), dtype=np.uint32)
        copy = np.zeros((len(full), 2), dtype=np.uint64)
        if len(full):
            for k in range(HASHES):
                values = (shingles ^ _FLIP[k]) * _TIMES[k]
                signature[:, k] = np.minimum.reduceat(values, begin[full]) >> np.uint64(32)
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
            for k in (0, 1):
                copy[:, k] = np.add.reduceat(mixed(words ^ (place * _TIMES[k])), first[full])
        yield pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array(full)),
            "size": pc.binary_length(batch["text"]).cast(pa.int64()).take(pa.array(full)),
            "copy": pa.array([x.tobytes() for x in copy], pa.binary()),
            "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
        })


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
        for band in range(BANDS):
            key = np.full(len(signature), band, dtype=np.uint64)
            for k in range(band * ROWS, (band + 1) * ROWS):
                key = mixed(key ^ signature[:, k]) + np.uint64(k)
            yield pa.record_batch({"bucket": pa.array(key.view(np.int64)), "node": batch["node"], "size": batch["size"]})


def _matrix(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint32).reshape(-1, HASHES)


def _pruned(threshold: float, tolerance: float):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = surviving(_matrix(batch["sa"].to_pylist()), _matrix(batch["sb"].to_pylist()), threshold, tolerance)
            yield batch.select(["a", "b"]).take(pa.array(rows))
    return prune


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    found = []
    for part in slices([pa.record_batch({"text": texts})], "text", 1 << 20):
        shingles, begin, _, _ = shingle_hashes(part["text"])
        found += [np.unique(shingles[a:b]) for a, b in zip(begin, begin[1:])]
    return found


def _similar(x: np.ndarray, y: np.ndarray, threshold: float) -> bool:
    if min(len(x), len(y)) < threshold * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= threshold * (len(both) - shared)


def _verified(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ta"):
            sets = []
            for side in ("ta", "tb"):
                texts = batch[side].dictionary_encode()
                distinct = _shingle_sets(texts.dictionary)
                sets.append([distinct[k] for k in texts.indices.to_pylist()])
            yield batch.select(["a", "b"]).filter(pa.array([_similar(x, y, threshold) for x, y in zip(*sets)], pa.bool_()))
    return verify


def _across(threshold: float, tolerance: float):
    """Verified links that connect the components of one cell of a bucket.

    Each text is compared with those of other components, likeliest first. A link joins two
    components for the rest of the cell, so there are fewer links than texts however many pairs are
    similar, and none is left out between texts that stay apart.
    """
    def connect(cell: pd.DataFrame) -> pd.DataFrame:
        node, block = cell["node"].to_numpy(), cell["own"].to_numpy()
        signature, component = _matrix(cell["signature"]), cell["component"].to_numpy().copy()
        sets = _shingle_sets(pa.array(cell["text"], pa.string()))
        two_blocks = (block != block[0]).any()
        found = []
        for i in range(len(cell)):
            apart = component[i + 1:] != component[i]
            if two_blocks:  # pairs inside a block have a cell of their own
                apart &= block[i + 1:] != block[i]
            others = np.flatnonzero(apart) + i + 1
            if not len(others):
                continue
            rows, matches = surviving(np.broadcast_to(signature[i], (len(others), HASHES)), signature[others], threshold, tolerance)
            for k in others[rows[np.argsort(-matches, kind="stable")]].tolist():
                if component[k] != component[i] and _similar(sets[i], sets[k], threshold):
                    found.append((min(node[i], node[k]), max(node[i], node[k])))
                    component[component == component[k]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return connect


def _linked(threshold: float, tolerance: float):
    """Count the links of each document in one cell of a class: the rows of all documents that a
    verified pair joins to it. Only the counts leave the cell, however many pairs there are."""
    def count(cell: pd.DataFrame) -> pd.DataFrame:
        nodes, first, at = np.unique(cell["node"].to_numpy(), return_index=True, return_inverse=True)
        block, copies = cell["own"].to_numpy(), cell["copies"].to_numpy()[first]
        signature, sets = _matrix(cell["signature"]), _shingle_sets(pa.array(cell["text"], pa.string()))
        sizes = np.array([len(x) for x in sets])
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(places, np.cumsum(sizes)[:-1])
        held = np.zeros(len(distinct), dtype=bool)
        linked = np.zeros((len(nodes), len(nodes)), dtype=bool)
        two_blocks = cell["i"].iloc[0] != cell["j"].iloc[0]
        for i in range(len(cell)):
            apart = at[i + 1:] != at[i]
            if two_blocks:  # pairs inside a block have a cell of their own
                apart &= block[i + 1:] != block[i]
            others = np.flatnonzero(apart) + i + 1
            rows, _ = surviving(np.broadcast_to(signature[i], (len(others), HASHES)), signature[others], threshold, tolerance)
            others = others[rows]
            if not len(others):
                continue
            held[sets[i]] = True
            begin = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(held[np.concatenate([sets[k] for k in others])], begin, dtype=np.int64)
            held[sets[i]] = False
            near = at[others[shared >= threshold * (sizes[i] + sizes[others] - shared)]]
            linked[at[i], near] = linked[near, at[i]] = True
        return pd.DataFrame({"node": nodes, "linked": [int(copies[x].sum()) for x in linked]})
    return count


def _cells(rows: DataFrame, group: str) -> DataFrame:
    """Split each group's rows (node, members, bytes) into blocks of bounded size, and repeat them so
    that any two nodes of a group meet in exactly one cell (group, i, j)."""
    blocks = F.ceil(F.greatest(F.col("members") / CELL, F.col("bytes") / CELL_BYTES)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                    *[c for c in rows.columns if c not in (group, "members", "bytes")]))


def _worded() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class _Grouping:
    """Tables behind the classes: `docs` (doc_id, text) and their `sketches`; `copies`, the node of each
    distinct text; `signatures`, the nodes' sizes and signatures; `compared`, the nodes' signatures and
    texts; and `classes`, the component of each node that has a link."""

    docs: DataFrame
    sketches: DataFrame
    copies: DataFrame
    signatures: DataFrame
    compared: DataFrame
    classes: DataFrame

    def labelled(self, results: DataFrame, *more: str) -> DataFrame:
        """One row per document from `results` (copy, class_id, more columns of type long)."""
        rows = self.sketches.select("doc_id", "copy").join(results, "copy").select("doc_id", "class_id", *more)
        bare = self.docs.filter(~_worded()).select("doc_id", F.col("doc_id").alias("class_id"), *[F.lit(0).cast("long").alias(c) for c in more])
        return rows.union(bare)


def _group(docs: DataFrame, threshold: float, tolerance: float, doc_id: str, text: str) -> _Grouping:
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = written(docs.mapInArrow(_sketch, "doc_id long, size long, copy binary, signature binary"), "sketches")
    copies = written(sketches.groupBy("copy").agg(F.min("doc_id").alias("node"), F.count("copy").alias("copies")), "copies")
    nodes = copies.filter("node is not null")
    first = written(sketches.join(nodes.select("copy", F.col("node").alias("doc_id")), ["copy", "doc_id"], "left_semi")
                    .select(F.col("doc_id").alias("node"), "size", "signature").distinct(), "signatures")

    buckets = first.mapInArrow(_buckets, "bucket long, node long, size long").distinct()
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count("node").alias("members"), F.sum("size").alias("bytes"))
    heads = written(heads.filter("members > 1"), "heads")
    members = written(buckets.join(heads, "bucket"), "members")
    texts = docs.filter(_worded()).join(first.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def verified(pairs: DataFrame) -> DataFrame:
        near = written(pairs, "candidates")
        side = lambda end, value: texts.select(F.col("doc_id").alias(end), F.col("text").alias(value))
        return written(near.join(side("a", "ta"), "a").join(side("b", "tb"), "b").select("a", "b", "ta", "tb")
                       .mapInArrow(_verified(threshold), "a long, b long").distinct(), "similar")

    signed = lambda end, value: first.select(F.col("node").alias(end), F.col("signature").alias(value))
    heads = F.slice(F.array_sort(F.collect_set("head")), 1, HEADS)
    pairs = members.filter("node <> head").groupBy(F.col("node").alias("b")).agg(heads.alias("heads")).select("b", F.explode("heads").alias("a"))
    links = verified(pairs.join(signed("b", "sb"), "b").join(signed("a", "sa"), "a").select("a", "b", "sa", "sb")
                     .mapInArrow(_pruned(threshold, tolerance), "a long, b long").distinct())

    classes = written(connected_components(links), "components")
    labelled = written(members.join(classes, "node", "left")
                       .select("bucket", "node", "members", "bytes", F.coalesce("component", "node").alias("component")), "labelled")
    mixed_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    cells = _cells(labelled.join(written(mixed_buckets.select("bucket"), "open_buckets"), "bucket"), "bucket")
    compared = first.select("node", "signature").join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
    added = written(cells.join(compared, "node").groupBy("bucket", "i", "j")
                    .applyInPandas(_across(threshold, tolerance), "a long, b long").distinct(), "similar")
    if not added.isEmpty():
        links = written(links.union(added).distinct(), "similar")
        classes = written(connected_components(links), "components")

    return _Grouping(docs, sketches, copies, first, compared, classes)


def document_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The classes of `similar_documents` alone, (doc_id, class_id), without comparing all texts of a class."""
    found = _group(docs, threshold, tolerance, doc_id, text)
    classes = found.copies.join(found.classes, "node", "left").select("copy", F.coalesce("component", "node").alias("class_id"))
    return found.labelled(classes)


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `threshold` on five-word shingles.

    Returns one row (doc_id, class_id, links) per input row. Documents connected by links, over any
    number of steps, share a class, named by its smallest doc_id. `links` counts the documents
    directly linked to this one by a verified pair or by having the same words, all of them.

    Texts with the same words in the same order are joined once, through one representative. In
    each MinHash bucket every text is then paired with the bucket's first, for a few buckets of each
    text. That connects most groups of near copies in linear time. Every bucket whose texts still lie
    in different classes is then compared in full, in cells of bounded size that return only the links
    needed to connect them. Linked texts share a class, so last the texts of each class are compared
    with each other, in cells again, which return the number of links of each text and no pairs. At a
    similarity of exactly 0.8 a pair misses all bands with probability 1.5e-5, above it with less.

    Null and empty texts have no shingles: such a row is its own class without links. A text of one
    to four words is a single shingle. Rows that repeat a doc_id count as versions of one document.
    A row with a null doc_id joins the class of its copies, if any, and is otherwise left unlabelled.
    """
    found = _group(docs, threshold, tolerance, doc_id, text)
    copies, classes = found.copies, found.classes
    sizes = copies.groupBy("node").agg(F.sum("copies").alias("copies"))
    grouped = classes.join(found.signatures.groupBy("node").agg(F.sum("size").alias("size")), "node").join(sizes, "node")
    extent = grouped.groupBy("component").agg(F.count("node").alias("members"), F.sum("size").alias("bytes"))
    cells = _cells(grouped.drop("size").join(extent, "component"), "component")
    linked = written(cells.join(found.compared, "node").groupBy("component", "i", "j")
                     .applyInPandas(_linked(threshold, tolerance), "node long, linked long"), "linked").groupBy("node").agg(F.sum("linked").alias("linked"))
    result = written(copies.join(classes, "node", "left").join(linked, "node", "left").select(
        "copy", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    return found.labelled(result, "links")
