"""Compress vectors to a few bytes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are trained by Lloyd's rounds over the whole table. The parts are kept where their entry
is: partitioned by (position, entry, salt). A round reads each partition in place, and only parts
whose nearest entry changed are shuffled to their new owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.session import written

SCALE = 4_096
# Components beyond this size would overflow 64 bits in squared distances.
LARGEST = float(1 << 14)
SALTED_ROWS = 100_000
MEMBERS = "position int, entry int, salt int, moved boolean, part array<long>"


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return np.asarray(lists.flatten()).reshape(len(lists), -1) if len(lists) else np.empty((0, 1), np.int64)


def _whole(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of floor(SCALE * component)."""
    return np.floor(_matrix(vectors).astype(np.float64) * SCALE).astype(np.int64)


def _members(position: int, entry: np.ndarray, salt: pa.Array, moved: np.ndarray | bool, parts: np.ndarray) -> pa.RecordBatch:
    n, width = parts.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(np.ascontiguousarray(parts).ravel()))
    return pa.record_batch({"position": pa.array(np.full(n, position, np.int32)), "entry": pa.array(entry.astype(np.int32)), "salt": salt,
                            "moved": pa.array(np.broadcast_to(moved, n)), "part": lists})


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower of equally near ones, and the squared distance."""
    best, least = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for k, entry in enumerate(entries):
        d = ((parts - entry) ** 2).sum(axis=1)
        nearer = d < least
        best[nearer], least[nearer] = k, d[nearer]
    return best, least


@dataclass(frozen=True)
class Codebooks:
    """`entries[position, entry]` is a part's worth of whole numbers, SCALE times the components."""

    entries: np.ndarray

    def text(self) -> str:
        """All components as decimal integers by position, entry and place, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the table's usual length, and all components present, finite and at most
    LARGEST in size. Adds nothing and shuffles only the counts of lengths."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    rows = vectors.filter(F.col(vector).isNotNull() & good & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(vector) == (usual["n"] if usual else 0))


def train_codebooks(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6,
                    vec_id: str = "vec_id", vector: str = "embedding") -> Codebooks:
    """Codebooks for `positions` equal consecutive parts of the vectors, `entries` in each.

    They start as the parts of the vectors with the smallest ids. Each round assigns every part to
    its nearest entry, and moves each entry to the mean of its parts, rounded down; an entry without
    parts stays. All arithmetic is on whole numbers, so results don't depend on the order of rows.

    Takes `usable_vectors`. Fewer vectors than `entries` give shorter codebooks, none give empty ones.
    Only codebooks and their sums reach the driver, a size that the parameters fix.
    """
    first = vectors.orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector).limit(entries).toArrow()[vector].combine_chunks()
    if not len(first):
        return Codebooks(np.zeros((positions, 0, 0), dtype=np.int64))
    whole = _whole(first)
    if whole.shape[1] % positions:
        raise ValueError(f"vectors of {whole.shape[1]} components can't be cut into {positions} equal parts")
    books = whole.reshape(len(whole), positions, -1).transpose(1, 0, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _whole(batch["vector"]).reshape(batch.num_rows, positions, -1)
            for p in range(positions):
                yield _members(p, _nearest(parts[:, p], books[p])[0], batch["salt"], True, parts[:, p])

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry = np.asarray(batch["position"]), np.asarray(batch["entry"])
            parts = _matrix(batch["part"])
            for p in np.unique(position).tolist():
                here = np.flatnonzero(position == p)
                best = _nearest(parts[here], books[p])[0]
                yield _members(p, best, batch["salt"].take(pa.array(here)), best != entry[here], parts[here])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            at = np.asarray(batch["position"]), np.asarray(batch["entry"])
            np.add.at(total, at, _matrix(batch["part"]))
            np.add.at(count, at, 1)
        p, e = np.nonzero(count)
        yield pa.record_batch({"position": pa.array(p, pa.int32()), "entry": pa.array(e, pa.int32()), "n": pa.array(count[p, e]),
                               "total": pa.array(total[p, e].tolist(), pa.list_(pa.int64()))})

    salts = vectors.count() // SALTED_ROWS + 1
    salted = vectors.select(F.col(vector).alias("vector"), F.pmod(F.xxhash64(vec_id), F.lit(salts)).cast("int").alias("salt"))
    members = written(salted.mapInArrow(cut, MEMBERS), "members")
    for k in range(rounds):
        # Residents are read where they lie; only newcomers go to their entry's owners. An entry has an
        # owner for each salt, so one that holds a third of all parts is spread like any others.
        arriving = members.filter("moved").repartition("position", "entry", "salt")
        resident = members.filter("not moved").unionByName(arriving)
        owned = resident.mapInArrow(sums, "position int, entry int, n long, total array<long>")
        means = owned.select("position", "entry", "n", F.posexplode("total").alias("place", "total")).groupBy("position", "entry", "place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        books = books.copy()
        books[means["position"], means["entry"], means["place"]] = means["total"].to_numpy() // means["n"].to_numpy()
        if k < rounds - 1:
            members = written(resident.mapInArrow(reassign, MEMBERS), "members")
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Codes of `usable_vectors`, where they are read: vec_id, label, code (one byte for each position,
    the index of its nearest entry) and error (the squared distances to these entries, summed)."""
    books = codebooks.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch["vector"]).reshape(batch.num_rows, len(books), -1)
            found = [_nearest(parts[:, p], books[p]) for p in range(len(books))]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                                   "error": pa.array(sum(least for _, least in found))})

    kind = vectors.schema[label].dataType.simpleString()
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    return rows.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long")
