"""Token ids in binary files: each id in the fewest bits that hold the vocabulary.

A file holds the ids of a run of documents, in ascending doc_id order:

* blocks of BLOCK_IDS ids (the last may be shorter), least significant bit first. All full blocks
  have the same size, so block k begins at k * (block bytes + 1) and can be read on its own;
* the document table: doc_id, token count and a null flag for each document, 8-byte integers;
* a trailer of five 8-byte integers: MAGIC, bits per id, ids, documents, and the table's offset.

A line feed follows every block, the table and the trailer. Integers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.text_arrays import slices
from blockwatch.llm.token_ids import SLICE_BYTES, encoder, shipped_tokenizer

BLOCK_IDS = 1 << 16
MAGIC = 0x31534449_4E454B4F
TRAILER = 5 * 8 + 1


def packed(ids: np.ndarray, bits: int) -> bytes:
    """Ids in `bits` bits each, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpacked(data: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype(np.uint32)
    spread = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (spread.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize documents, close each with `end_id`, and write them to new files under `path`.

    Documents are range-partitioned by doc_id; the files, by name, continue each other. They are
    written by Spark's own committer, so any file system that Spark knows will do, and a failed task
    leaves nothing behind. A null text is empty; a null doc_id comes first; rows that repeat a
    doc_id are documents of their own, in order of their text.
    """
    spec = shipped_tokenizer(docs.sparkSession, tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec.value)
        bits = max(1, int(max(tokens.size - 1, end_id)).bit_length())
        row = lambda data: pa.record_batch({"value": pa.array([data], pa.binary())})
        waiting, table, total, at = np.empty(0, np.uint32), [], 0, 0
        for batch in slices(batches, "text", SLICE_BYTES):
            flat, first = tokens.encode(batch["text"])
            ids = np.insert(flat, first[1:], np.uint32(end_id))
            names = batch["doc_id"]
            table.append(np.stack([np.asarray(names.fill_null(0)), np.diff(first) + 1, np.asarray(names.is_null())], axis=1).astype("<i8"))
            total += len(ids)
            waiting = np.concatenate([waiting, ids])
            while len(waiting) >= BLOCK_IDS:
                block, waiting = packed(waiting[:BLOCK_IDS], bits), waiting[BLOCK_IDS:]
                at += len(block) + 1
                yield row(block)
        if table:
            if len(waiting):
                block = packed(waiting, bits)
                at += len(block) + 1
                yield row(block)
            whole = np.concatenate(table)
            yield row(whole.tobytes())
            yield row(np.array([MAGIC, bits, total, len(whole), at], dtype="<i8").tobytes())

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.text(path)


def _trailer(content: memoryview) -> tuple[int, int, int, int]:
    magic, *rest = np.frombuffer(content[-TRAILER:-1], dtype="<i8").tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    return tuple(rest)


def _total_ids(content: Column) -> Column:
    """The trailer's count of ids, read in the JVM: files need not go through Python for it."""
    digits = F.hex(F.substring(content, 16 - TRAILER, 8))
    return F.conv(F.concat(*[F.substring(digits, k, 2) for k in range(15, 0, -2)]), 16, 10).cast("long")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder.cache_clear()  # a process that wrote files before needs its words no longer
    for batch in batches:
        for file, value in zip(batch["path"], batch["content"]):
            content = memoryview(value.as_buffer())
            bits, total, n_docs, table_at = _trailer(content)
            table = np.frombuffer(content[table_at:table_at + 24 * n_docs], dtype="<i8").reshape(n_docs, 3)
            size, ends = (BLOCK_IDS * bits + 7) // 8 + 1, np.cumsum(table[:, 1])
            ids = np.concatenate([unpacked(content[k // BLOCK_IDS * size:table_at], bits, min(BLOCK_IDS, total - k))
                                  for k in range(0, total, BLOCK_IDS)])
            for k in range(0, n_docs, 1_000):
                part, stop = table[k:k + 1_000], ends[k:k + 1_000]
                yield pa.record_batch({
                    "file": pa.array([file.as_py()] * len(part)),
                    "doc_id": pa.array(part[:, 0], mask=part[:, 2].astype(bool)),
                    "start": pa.array(stop - part[:, 1]),
                    "n_tokens": pa.array(part[:, 1]),
                    "token_ids": pa.array([ids[b - n:b].astype("<u4").tobytes() for b, n in zip(stop.tolist(), part[:, 1].tolist())], pa.binary()),
                })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with doc_id, start (the tokens of all documents
    before it, over all files), n_tokens and token_ids (unsigned 32-bit little-endian integers)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).filter("length > 0").select("path", "content")
    totals = files.select(F.col("path").alias("file"), _total_ids(F.col("content")).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    # One row per file, so the broadcast side stays small however many documents the files hold.
    rows = files.mapInArrow(_documents, "file string, doc_id long, start long, n_tokens long, token_ids binary")
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids")
