"""Pack documents into fixed-length training sequences of about equal compute cost."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.text_arrays import slices
from blockwatch.llm.token_ids import SLICE_BYTES, encoder, shipped_tokenizer

BUFFER_TOKENS = 2 << 20
TRIES = 16
# Packing holds little else in memory, so it can remember the tokens of more words (about 60 MB).
REMEMBERED_PIECES = 400_000
SCHEMA = "doc_id long, doc_tokens long, start long, sequence_id long, offset long, token_ids binary"

Piece = tuple[int, int, int]
Placed = tuple[int, int, int, int, int]


def plan_sequences(sizes: list[int], length: int, attention: float) -> list[Placed]:
    """Place documents of the given sizes: (document, start, tokens, sequence, offset) per piece.

    A piece of n tokens costs n + attention * n * n. Documents longer than a sequence first fill
    whole sequences. The rest go, longest first, to the cheapest sequence with room for them; if
    none of the cheapest has it, the piece is cut to fill the roomiest of those. All sequences are
    full but for the tokens left over, which come from the shortest pieces and form sequences whose
    lengths are powers of two. So no sequence needs padding.
    """
    placed: list[Placed] = []
    rest: list[Piece] = []
    n_sequences = 0
    for doc, size in enumerate(sizes):
        whole = size // length
        placed += [(doc, k * length, length, n_sequences + k, 0) for k in range(whole)]
        n_sequences += whole
        if size % length:
            rest.append((size % length, doc, whole * length))
    rest.sort()

    over = sum(n for n, _, _ in rest) % length
    for room in (1 << k for k in reversed(range(over.bit_length())) if over >> k & 1):
        offset = 0
        while offset < room:
            n, doc, start = rest[0]
            part = min(n, room - offset)
            placed.append((doc, start, part, n_sequences, offset))
            offset += part
            if part == n:
                rest.pop(0)
            else:
                rest[0] = (n - part, doc, start + part)
        n_sequences += 1

    rest.sort()
    open_ones = [(0.0, n_sequences + k, 0) for k in range(sum(n for n, _, _ in rest) // length)]
    heapify(open_ones)
    while rest:
        n, doc, start = rest.pop()
        while n:
            tried = []
            while open_ones and len(tried) < TRIES and (not tried or length - tried[-1][2] < n):
                tried.append(heappop(open_ones))
            chosen = tried[-1] if length - tried[-1][2] >= n else min(tried, key=lambda s: s[2])
            cost, sequence, used = chosen
            part = min(n, length - used)
            placed.append((doc, start, part, sequence, used))
            for other in tried:
                if other is not chosen:
                    heappush(open_ones, other)
            if used + part < length:
                heappush(open_ones, (cost + part + attention * part * part, sequence, used + part))
            n, start = n - part, start + part
    return placed


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, attention: float = 1 / 6144,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents, close each with `end_id`, and pack them into sequences of `length` tokens.

    Returns one row per piece: doc_id, doc_tokens (of the whole document, end included), start (its
    document's tokens before it), sequence_id, offset (in the sequence) and token_ids (unsigned
    32-bit little-endian integers). Every token lies in exactly one piece.

    Each task packs what it reads, about two million tokens at a time, so nothing is shuffled, memory
    stays bounded, and a repeated task yields its sequences whole. A null or empty text is a document
    of the end id alone. Rows that repeat a doc_id are packed as documents of their own.
    """
    spec = shipped_tokenizer(docs.sparkSession, tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = encoder(spec.value, REMEMBERED_PIECES), TaskContext.get()
        base = (task.partitionId() if task else 0) << 33
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            placed = plan_sequences([len(x) for x in ids], length, attention)
            for k in range(0, len(placed), 5_000):
                rows = placed[k:k + 5_000]
                yield pa.record_batch({
                    "doc_id": pa.array([names[d] for d, *_ in rows], pa.int64()),
                    "doc_tokens": pa.array([len(ids[d]) for d, *_ in rows], pa.int64()),
                    "start": pa.array([s for _, s, _, _, _ in rows], pa.int64()),
                    "sequence_id": pa.array([base + q for _, _, _, q, _ in rows], pa.int64()),
                    "offset": pa.array([o for *_, o in rows], pa.int64()),
                    "token_ids": pa.array([ids[d][s:s + n].tobytes() for d, s, n, _, _ in rows], pa.binary()),
                })
            base += max((q for _, _, _, q, _ in placed), default=-1) + 1
            ids.clear()
            names.clear()
            held = 0

        for batch in slices(batches, "text", SLICE_BYTES):
            flat, first = tokens.encode(batch["text"])
            for name, a, b in zip(batch["doc_id"].to_pylist(), first.tolist(), first[1:].tolist()):
                ids.append(np.append(flat[a:b], np.uint32(end_id)).astype("<u4"))
                names.append(name)
                held += b - a + 1
            if held >= BUFFER_TOKENS:
                yield from flush()
        yield from flush()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA)
