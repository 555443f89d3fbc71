"""Find passages of test items in documents, with an inverted index of word positions.

The index stores where each word of the test items stands in the documents. A passage is looked up
by its two rarest words: their position lists, shifted by the words' places in the passage, are
intersected, and only where both agree are the other words' lists read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.session import written
from blockwatch.operators.sizing import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What stands between words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOC = ["doc_id", "copy"]


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.

    A text that begins or ends with another character has an empty string at that end.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), BETWEEN)


def word_count(found: Column) -> Column:
    """How many of the `words` are not empty; only the first and the last can be."""
    last = F.when((F.size(found) > 1) & (F.element_at(found, -1) == ""), 1).otherwise(0)
    return (F.size(found) - F.when(F.get(found, F.lit(0)) == "", 1).otherwise(0) - last).cast("long")


def _identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, copy, text): `copy` tells texts that share a doc_id apart."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))


def item_words(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, place, word) for every word of every item."""
    found = F.filter(words(F.col(text)), lambda w: w != "")
    return items.select(F.col(item_id).cast("string").alias("item_id"), F.xxhash64(text).alias("version"),
                        F.posexplode(found).alias("place", "word")).distinct()


def store_positions(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index (term, doc_id, copy, position) of all occurrences of `terms` (term, word).

    Documents are cut into words where they are read. The optimizer broadcasts the terms if they are
    few, so that only occurrences leave the scan.
    """
    every = _identified(docs, doc_id, text).select(*DOC, F.posexplode(words(F.col("text"))).alias("position", "word"))
    return written(every.join(terms, "word").select("term", *DOC, "position"), "word_positions")


def _windows(placed: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """(item_id, version, n, anchors): for each window of `length` words the places of its two rarest
    ones. Windows with a word that no document holds are left out."""
    often = index.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    rated = placed.join(often, "term", "left").groupBy("item_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("times", F.lit(0)).alias("times")))).alias("rated"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("rated") - length + 1, F.lit(1)))
    rarest = F.transform(starts, lambda s: F.slice(F.array_sort(F.transform(
        F.slice("rated", s, length), lambda w: F.struct(w["times"].alias("times"), w["place"].alias("place")))), 1, 2))
    possible = F.filter(rarest, lambda pair: pair[0]["times"] > 0)
    return rated.select("item_id", "version", F.least(F.size("rated"), F.lit(length)).alias("n"),
                        F.array_distinct(F.transform(possible, lambda pair: F.transform(pair, lambda w: w["place"]))).alias("anchors"))


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents repeat `length` words in a row of an item, or all words of a shorter item.

    Returns one row (doc_id, copy, item_id, kind, start, places) for each item and alignment found:
    `places` are the words hit, counted from the document's first word, and `copy` is the text's
    hash, which tells rows with one doc_id apart. `kind` is `phrase` for words that stand as in the
    item. With `slack`, there are also `near` rows: the two rarest words of a window stand up to
    `slack` words nearer or farther apart than in the item, and all of the window's words lie within
    `slack` words of their place.

    Null and empty texts and items match nothing. Repeated rows of a document or an item give their
    matches once. Items that share an id and differ in text are searched for one by one.
    """
    placed = item_words(items, item_id, item_text)
    terms = written(placed.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "terms")
    placed = written(placed.join(terms, "word").drop("word"), "item_words")
    index = store_positions(docs, terms, doc_id, text)
    windows = written(_windows(placed, index, length), "windows")

    anchors = windows.select("item_id", "version", F.explode(F.array_distinct(F.flatten("anchors"))).alias("place"))
    anchors = anchors.join(placed, ["item_id", "version", "place"])
    shifted = index.join(anchors, "term").select(*DOC, "item_id", "version", (F.col("position") - F.col("place")).alias("start"), "place")
    # Where words may move, alignments that differ by up to `slack` meet under a common start.
    starts = F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)) if slack else F.col("start")
    met = shifted.withColumn("start", starts).groupBy(*DOC, "item_id", "version", "start").agg(F.collect_set("place").alias("met"))
    met = met.join(windows, ["item_id", "version"]).filter(F.exists("anchors", lambda pair: F.size(F.array_except(pair, F.col("met"))) == 0))
    met = written(met.select(*DOC, "item_id", "version", "start", "n"), "alignments")

    # Few documents repeat anything, so the other words' lists are first cut down to those that do.
    aligned = broadcast_if_small(met.select(*DOC).distinct()).alias("m")
    index = index.alias("w").join(aligned, F.col("w.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("w.copy") == F.col("m.copy")), "left_semi")

    moved = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    wanted = met.join(placed, ["item_id", "version"]).withColumn("moved", moved).withColumn("position", F.col("start") + F.col("place") + F.col("moved"))
    same = (F.col("w.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("w.copy") == F.col("i.copy"))
            & (F.col("w.position") == F.col("i.position")) & (F.col("w.term") == F.col("i.term")))
    held = wanted.alias("w").join(index.alias("i"), same).select("w.*").groupBy(*DOC, "item_id", "version", "start", "n").agg(
        F.array_sort(F.collect_set(F.when(F.col("moved") == 0, F.col("place")))).alias("phrase"),
        F.array_sort(F.collect_set("place")).alias("near"))

    def runs(places: str) -> Column:
        """The places in runs of at least n."""
        at = F.col(places)
        whole = F.filter(at, lambda p, k: F.get(at, k + F.col("n") - 1) == p + F.col("n") - 1)
        return F.array_distinct(F.flatten(F.transform(whole, lambda p: F.sequence(p, p + F.col("n") - 1))))

    kinds = [F.struct(F.lit("phrase").alias("kind"), runs("phrase").alias("places"))]
    if slack:
        kinds.append(F.struct(F.lit("near").alias("kind"), F.array_except(runs("near"), runs("phrase")).alias("places")))
    found = held.select(*DOC, "item_id", "start", F.explode(F.array(*kinds)).alias("found")).filter(F.size("found.places") > 0)
    return found.select(*DOC, "item_id", "found.kind", "start", F.transform("found.places", lambda p: p + F.col("start")).alias("places"))


def passage_overlap(docs: DataFrame, items: DataFrame, length: int = 10, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document repeats test items, word for word.

    Returns one row per input row: doc_id, n_words, n_hit (words inside a repeated passage) and items
    (the ids of the items repeated, sorted as text). Documents without words have no hits.
    """
    matches = find_passages(docs, items, length, 0, doc_id, text, item_id, item_text)
    hits = matches.select(*DOC, "item_id", F.explode("places").alias("place"))
    hits = hits.groupBy(*DOC, "place").agg(F.collect_set("item_id").alias("items")).groupBy(*DOC).agg(
        F.count("place").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    counted = _identified(docs, doc_id, text).select(*DOC, word_count(words(F.col("text"))).alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.copy") == F.col("h.copy"))
    return counted.join(written(hits, "passage_hits").alias("h"), same, "left").select(
        "d.doc_id", "d.n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"))
