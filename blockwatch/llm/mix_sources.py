"""Mix a corpus so that each source gets a set share of the words: weighted fair queueing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.llm.row_keys import keyed_rows
from blockwatch.session import written

CELL_ROWS = 20_000
_BEFORE = (Window.unboundedPreceding, -1)


def _running(df: DataFrame, value: str, by: list[str], cell: Column, order: list[str]) -> DataFrame:
    """Add `total`: the running sum of `value` within `by`, in the order of (cell, *order).

    The caller's `cell` cuts the order into many small ranges. Rows are only ever sorted inside one
    cell; what lies before a cell comes from the sums per cell, a far smaller table. So a group
    with a third of all rows is spread over as many tasks as any other rows.
    """
    df = df.withColumn("cell", cell)
    sums = df.groupBy(*by, "cell").agg(F.sum(value).alias("inside"))
    before = Window.partitionBy(*by).orderBy("cell").rowsBetween(*_BEFORE) if by else Window.orderBy("cell").rowsBetween(*_BEFORE)
    offsets = sums.select(*[F.col(c).alias(f"of_{c}") for c in by], F.col("cell").alias("of_cell"),
                          F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*by, "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = F.col("cell") == F.col("of_cell")
    for c in by:
        match = match & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    ranked = df.withColumn("total", F.sum(value).over(inside))
    return ranked.join(offsets, match).withColumn("total", F.col("total") + F.col("offset")).drop(*offsets.columns, "cell")


def source_targets(totals: DataFrame, budget_share: float = 1.5, max_repeats: int = 2,
                   weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Share a budget of words over sources by weight, none above `max_repeats` times its own size.

    `totals` has one row per (source, source_size). Sources take the weights in turn, in code-point
    order with null last. With targets min(limit, level * weight), the level follows from sorting
    sources by limit / weight: below some place all are at their limit, the rest share what is left.
    The windows run in one task, over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shares = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
    shares = shares.withColumn("limit", F.col("source_size") * float(max_repeats))
    whole = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    shares = shares.withColumn("level", (
        F.sum("source_size").over(whole) * budget_share - F.coalesce(F.sum("limit").over(order.rowsBetween(*_BEFORE)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.first(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return shares.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


@dataclass(frozen=True)
class Mixture:
    """`documents`: one row per input document with doc_id, source, size, source_size, target,
    `finishes` (the virtual finish time of each copy), `taken` (the words the mix takes) and the kept columns.
    `end`: the finish time at which the budget is spent."""

    documents: DataFrame
    end: float


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(docs: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, weights: tuple[float, ...] = (5, 2, 1),
                seed: int = 17, doc_id: str = "doc_id", source: str = "source", text: str = "text", keep: tuple[str, ...] = ()) -> Mixture:
    """Schedule documents so that every prefix of the mix holds sources near their target shares.

    Documents are shuffled by a hash of their id and text. A document's virtual finish time is the words of
    its source up to and including it, divided by the source's target; each source may be gone
    through `max_repeats` times. In global order of finish time, copies are taken until the budget,
    `budget_share` of all words, is spent. Whole documents are taken, so a source misses its target
    by about one document at most.

    A null text has 0 words and is never taken; a null source is a source of its own. Equal rows are
    scheduled one after the other. Only ids, sources, sizes and the columns named by `keep` are shuffled.
    """
    sizes = written(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                                F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("turn"), *keep), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), budget_share, max_repeats, weights)
    targets = written(targets, "targets")
    rows, budget = sizes.count(), targets.agg(F.sum("target")).first()[0] or 0.0
    cells = rows // CELL_ROWS + 1

    cell = F.floor((F.col("turn") / 2.0**64 + 0.5) * cells)
    queued = _running(sizes, "size", ["source"], cell, ["turn", "doc_id"])
    queued = queued.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    finish = [(F.col("total") + F.col("source_size") * F.lit(k)) / F.col("target") for k in range(max_repeats)]
    queued = written(queued.withColumn("finishes", F.when(F.col("size") > 0, F.array(*finish)).otherwise(F.array())), "queue")

    copies = queued.select("size", "turn", F.explode("finishes").alias("finish"))
    mixed = _running(copies, "size", [], F.floor(F.col("finish") * cells), ["finish", "turn"])
    end = mixed.filter(F.col("total") <= budget).agg(F.max("finish")).first()[0] or 0.0
    taken = F.col("size") * F.size(F.filter("finishes", lambda f: f <= end))
    return Mixture(queued.select("doc_id", "source", "size", "source_size", "target", "finishes", taken.alias("taken"), *keep), end)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the input rows, each as often as it is taken, in global order of finish time.

    Columns are those of the input. Takes the options of `mix_sources`. Each row is scheduled by itself,
    also where rows repeat an id or everything; a row without words is never taken.
    """
    rows = keyed_rows(docs)
    columns = {name: f"document.{options.pop(name, name)}" for name in ("doc_id", "source", "text")}
    mixture = mix_sources(rows.select("row", *[F.col(c).alias(name) for name, c in columns.items()]), keep=("row",), **options)
    taken = mixture.documents.select("row", F.explode("finishes").alias("finish")).filter(F.col("finish") <= mixture.end)
    return rows.join(taken, "row").orderBy("finish", "row").select("document.*")
