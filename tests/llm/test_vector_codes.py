"""Vector codes against Lloyd's rounds in plain whole numbers."""

import math
import random

import numpy as np

from blockwatch.llm.code_vectors import encode_vectors, train_codebooks, usable_vectors

VECTORS = "vec_id long, embedding array<float>, label int, part string"


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def expected(rows, positions, entries, rounds):
    whole = {v: [math.floor(4096 * x) for x in e] for v, e, *_ in rows}
    width = len(next(iter(whole.values()))) // positions
    cut = {v: [x[p * width:(p + 1) * width] for p in range(positions)] for v, x in whole.items()}
    books = [[cut[v][p] for v in sorted(cut)[:entries]] for p in range(positions)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for parts in cut.values():
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    codes = {v: [nearest(parts[p], books[p]) for p in range(positions)] for v, parts in cut.items()}
    return books, {v: (bytes(k for _, k in c), sum(d for d, _ in c)) for v, c in codes.items()}


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr("blockwatch.llm.code_vectors.SALTED_ROWS", 50)
    rng = random.Random(2)
    near = lambda x: float(np.float32(x))
    rows = [(k, [near(rng.gauss(0, 0.3) + (k % 3)) for _ in range(8)], k % 4 or None, "x") for k in range(5, 200)]
    rows += [(k, rows[0][1], 1, "x") for k in range(300, 400)]
    odd = [(1, None, 1, "x"), (2, [float("nan")] * 8, 1, "x"), (3, [float("inf")] + [0.0] * 7, 1, "x"), (4, [None] * 8, 1, "x"), (0, [1.0], 1, "x")]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, VECTORS), "embedding")
    books = train_codebooks(vectors, positions=4, entries=6, rounds=3)
    want_books, want = expected(rows, 4, 6, 3)
    assert books.entries.tolist() == want_books
    got = encode_vectors(vectors, books).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(rows)
    assert {r.vec_id: r.label for r in got} == {r[0]: r[2] for r in rows}


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None, "x"), (1, [0.0] * 8, 2, "x")], VECTORS)
    few = usable_vectors(table, "embedding")
    assert [r.error for r in encode_vectors(few, train_codebooks(few)).collect()] == [0, 0]
    none = usable_vectors(table.limit(0), "embedding")
    assert encode_vectors(none, train_codebooks(none)).count() == 0
