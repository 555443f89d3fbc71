"""The Merkle manifest against a direct construction of the trees."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blockwatch.llm.merkle_manifest import merkle_manifest

ROWS = "doc_id long, text string, source string, lang string, n_chars long, proof string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(r, n_chars=None):
    return h(*map(field, (r[0], r[2], r[3], r[4] if n_chars is None else n_chars, r[1])))


def tree(nodes):
    """The root, and each node's list of (siblings, whether they come first)."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for k, place in enumerate(at):
            pair = level[place // 2 * 2:place // 2 * 2 + 2]
            paths[k].append(([pair[1 - place % 2]] if len(pair) == 2 else [], place % 2 == 1))
            at[k] = place // 2
        level = [h(*level[k:k + 2]) for k in range(0, len(level), 2)]
    return level[0], paths


def expected(rows, tampered):
    langs = sorted({r[3] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[3] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs]
    inner = [tree([leaf(r) for r in g]) for g in groups]
    root, outer = tree([top for top, _ in inner])
    found = []
    for g, (top, paths), above in zip(groups, inner, outer):
        for r, path in zip(g, paths):
            node = leaf(r, r[4] + 1 if tampered(r) and r[4] is not None else None)
            for siblings, first in path + above:
                node = h(*siblings, node) if first else h(node, *siblings)
            proof = h(*[x for siblings, _ in path + above for x in siblings])
            found.append((r[0], leaf(r), top, root, proof, node))
    return sorted(found, key=repr)


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_matches_direct_trees(spark, monkeypatch, height):
    monkeypatch.setattr("blockwatch.llm.merkle_manifest.HEIGHT", height)
    rows = [(k, f"text {k} é", "s", ("en", "de", "fr", None)[min(k % 5, 3)], 10 + k, "x") for k in range(2**53, 2**53 + 41)]
    rows += [(1, None, None, "only", None, None), (None, "", "s", "en", 3, None), (None, "", "s", "en", 4, None), (5, "same", "s", "en", 4, None)] * 2
    tampered = lambda r: zlib.crc32(str(r[0]).encode()) % 3 == 0
    now = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = [r for r in rows if r[0] is not None or not tampered(r)] if height == 1 else rows
    got = merkle_manifest(spark.createDataFrame(rows, ROWS), {"n_chars": now}).collect()
    want = expected(rows, lambda r: r[0] is not None and tampered(r))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got), key=repr) == want
    assert {r.folded_root == r.root for r in got} == {True, False}


def test_manifest_of_small_tables(spark):
    table = spark.createDataFrame([(1, "a", "s", "en", 1, "x")], ROWS)
    one = merkle_manifest(table).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == "" and one.proof_sha256 == h()
    assert merkle_manifest(table.limit(0)).count() == 0
