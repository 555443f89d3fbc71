"""Passages shared with test items, against a direct search."""

import random
import re

from pyspark.sql import functions as F

from blockwatch.llm.find_passages import find_passages, passage_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, word string, place int", "item_id long, text string, position int"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, length=10):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(length, len(item))
        windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(doc) - n + 1):
            if tuple(doc[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


def test_overlap_matches_direct_search(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "ß", "Über"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, some(rng.randrange(1, 40))) for k in range(12)] + [(20, None), (21, "..."), (3, "w1 w2 w1 w2"), (22, "the " * 15), (22, "the " * 15)]
    docs = []
    for k in range(60):
        item = rng.choice(items[:12])[1].split()
        a = rng.randrange(len(item))
        docs.append((k, f"...{some(30)}, {' '.join(item[a:a + rng.randrange(8, 14)]).upper() if k % 2 else ' - '.join(item)}! {some(20)}" + "?" * (k % 3)))
    docs += [(7, "w1 w2, w1 w2 w1 w2"), (None, items[0][1]), (None, items[1][1]), (90, None), (91, ""), (92, " . "), (93, "The " * 500), (93, "The " * 500)]
    got = passage_overlap(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), spark.createDataFrame([(*i, 0) for i in items], ITEMS)).collect()
    want = [(d, *expected(t, items)) for d, t in docs]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == sorted(want, key=repr)


def test_near_passages_need_slack(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, "so " + item), (2, item.replace("zeta", "zeta indeed")), (3, item.replace("zeta", "zeta and then of course")), (4, "alpha kappa")]
    docs = spark.createDataFrame([(*d, None, 0) for d in docs], DOCS)
    items = spark.createDataFrame([(1, item, 0)], ITEMS)
    kinds = lambda slack: {(r.doc_id, r.kind) for r in find_passages(docs, items, slack=slack).collect()}
    assert kinds(0) == {(1, "phrase")}
    assert {(d, k) for d, k in kinds(1) if d != 1} == {(2, "near")} and (1, "phrase") in kinds(1)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", "", 0)], DOCS), spark.createDataFrame([(1, "a b c", 0)], ITEMS)
    assert passage_overlap(docs.limit(0), items).count() == 0
    assert [(r.n_words, r.n_hit, r["items"]) for r in passage_overlap(docs, items.limit(0)).collect()] == [(3, 0, [])]
    assert find_passages(docs, items).select(F.size("places")).first()[0] == 3
