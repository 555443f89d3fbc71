"""The daily homicide ledger: parse, upsert page totals, pair rows with predecessors, apply pages
one at a time under the gates, and forecast year-end totals."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blockwatch.functions import clean as C
from blockwatch.operators import pages as P

LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """(series, date timestamp_ntz, total): the text date parsed field by field; bad text is null."""
    d = F.col("date")
    return ledger.select(
        "series", C.event_time(F.substring(d, 1, 10), F.substring(d, 12, 8)).alias("date"), "total"
    ).withColumn("date", F.when(F.col("date").isNotNull() & (F.length(d) == 19) & (F.substring(d, 11, 1) == " "),
                                F.col("date")))


def page_rows(pages: DataFrame) -> DataFrame:
    """Each page's candidate ledger row: page_id, series, fetched_at, as_of, total = api_total."""
    f = P.as_of(P.page_features(pages))
    return f.select("page_id", "series", "fetched_at", "as_of", F.col("api_total").alias("total"))


def ledger_upsert(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per (series, date) over stored rows and page rows (series, as_of, total).

    Page rows replace stored ones at the same timestamp; among pages the latest fetched_at wins,
    then the higher page_id. A grouped max_by, so it combines map-side and is idempotent. Stored rows
    without a readable date are kept as they are.
    """
    s = stored.select("series", "date", "total", F.lit(0).alias("prio"),
                      F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("long").alias("page_id"))
    p = candidates.select("series", F.col("as_of").alias("date"), "total", F.lit(1).alias("prio"),
                          "fetched_at", "page_id")
    both = s.unionByName(p).where(F.col("date").isNotNull())
    merged = both.groupBy("series", "date").agg(
        F.max_by("total", F.struct("prio", "fetched_at", "page_id")).alias("total"))
    return merged.unionByName(stored.where(F.col("date").isNull()).select("series", "date", "total"))


def previous_total(ledger: DataFrame) -> DataFrame:
    """Each row with the date and total of the row before it in its series."""
    w = Window.partitionBy("series").orderBy("date")
    return (
        ledger.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_total", F.lag("total").over(w))
        .withColumn("same_year", F.coalesce(F.year("prev_date") == F.year("date"), F.lit(False)))
    )


def monotonic_gate(stored: DataFrame, candidates: DataFrame, force: bool = False) -> DataFrame:
    """Judge each page row against the stored row of its series with the greatest date before
    as_of (a stored row at exactly as_of is ignored): fails only on a same-year decrease."""
    s = stored.select("series", "date", "total", F.lit(None).cast("long").alias("page_id"),
                      F.lit(0).alias("kind"))
    p = candidates.select("series", F.col("as_of").alias("date"), "total", "page_id", F.lit(1).alias("kind"))
    w = Window.partitionBy("series").orderBy(F.col("date").asc_nulls_first(), F.col("kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("kind") == 0, F.struct("date", "total")), ignorenulls=True).over(w)
    judged = s.unionByName(p).withColumn("prev", prev).where(F.col("kind") == 1)
    judged = judged.withColumn("prev", F.when(F.col("date").isNotNull(), F.col("prev")))
    fails = (F.col("prev").isNotNull() & (F.year("prev.date") == F.year("date"))
             & (F.col("total") < F.col("prev.total")))
    passed = F.lit(True) if force else ~F.coalesce(fails, F.lit(False))
    return judged.select(
        "page_id", "series", F.col("date").alias("as_of"), "total",
        F.col("prev.date").alias("prev_date"), F.col("prev.total").alias("prev_total"),
        passed.alias("passed"))


def year_rollover(pages: DataFrame) -> DataFrame:
    """Gate: the fetch year must be the latest closed year (table 1) + 1. No override."""
    f = P.page_features(pages)
    closed = F.array_max("closed_years")
    return f.select(
        "page_id", F.year("fetched_at").alias("current_year"), closed.alias("latest_closed_year"),
        F.coalesce(F.year("fetched_at") == closed + 1, F.lit(False)).alias("passed"))


# ---------------------------------------------------------------- sequential application

APPLY_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("total", T.LongType()),
    T.StructField("gate", T.StringType()),
])


def _apply_series(stored: pd.DataFrame, pages: pd.DataFrame, force: bool) -> pd.DataFrame:
    """Apply the pages of one series and year in fetch order to its ledger; emit final rows and rejections."""
    series = stored["series"].iloc[0] if len(stored) else pages["series"].iloc[0]
    book: dict = {}
    for d, t in zip(stored["date"], stored["total"]):
        if pd.notna(d):
            book[pd.Timestamp(d)] = None if pd.isna(t) else int(t)
    dates = sorted(book)
    out = [(series, "ledger", None, None, None if pd.isna(t) else int(t), None)
           for d, t in zip(stored["date"], stored["total"]) if pd.isna(d)]
    pages = pages.sort_values(["fetched_at", "page_id"])
    for row in pages.itertuples(index=False):
        gate = None
        if not row.rollover_ok:
            gate = "gate_year_rollover"
        elif not row.lengths_ok:
            gate = "gate_aligned_lengths"
        elif pd.isna(row.as_of):
            gate = "page_as_of"
        if gate is None:
            at = pd.Timestamp(row.as_of)
            total = None if pd.isna(row.total) else int(row.total)
            i = bisect.bisect_left(dates, at)
            if not force and total is not None and i > 0:
                prev = dates[i - 1]
                prev_total = book[prev]
                if prev_total is not None and prev.year == at.year and total < prev_total:
                    gate = "gate_monotonic_total"
        if gate is not None:
            out.append((series, "rejected", int(row.page_id), row.as_of if pd.notna(row.as_of) else None,
                        None if pd.isna(row.total) else int(row.total), gate))
            continue
        if at not in book:
            bisect.insort(dates, at)
        book[at] = total
        out.append((series, "accepted", int(row.page_id), at, total, None))
    for d in dates:
        out.append((series, "ledger", None, d, book[d], None))
    return pd.DataFrame(out, columns=[f.name for f in APPLY_SCHEMA.fields])


def apply_pages(stored: DataFrame, pages: DataFrame, force: bool = False) -> DataFrame:
    """Apply pages one at a time per series, in fetched_at order (then page_id), to the stored
    ledger. A page is rejected when it fails the rollover or length gate, or when its row is a
    same-year decrease against the ledger as it stands (predecessor: latest row before as_of).

    Returns kind = 'ledger' rows (the final ledger), 'accepted' and 'rejected' rows (with gate).
    A page is only ever compared with rows of its own year, so each year of a series is a co-grouped
    task of its own, however long the series is. Each page is parsed once.
    """
    year = lambda date: F.coalesce(F.year(date), F.lit(0)).alias("year")
    judged = judged_pages(pages).select("*", year("as_of"))
    return stored.select("*", year("date")).groupBy("series", "year").cogroup(judged.groupBy("series", "year")).applyInPandas(
        lambda s, p: _apply_series(s, p, force), APPLY_SCHEMA)


def judged_pages(pages: DataFrame) -> DataFrame:
    """`page_rows` with the results of the two gates that need nothing but the page: rollover_ok and lengths_ok."""
    f = P.as_of(P.with_totals(pages))
    return f.select(
        "page_id", "series", "fetched_at", "as_of", F.col("api_total").alias("total"),
        F.coalesce(F.year("fetched_at") == F.array_max("closed_years") + 1, F.lit(False)).alias("rollover_ok"),
        ((F.size("annual_years") == F.size("annual_values")) & (F.size("ytd_years") == F.size("ytd_values"))).alias("lengths_ok"))


def monthly_counts(ledger: DataFrame) -> DataFrame:
    """Homicides per series and month (its first day), from the year-to-date totals of a ledger.

    A month's count is its latest total less that of the month before; totals restart in January. It is
    null where the month before has no row, and negative where a correction took back more than the
    month added. Rows without a date or total are left out.
    """
    rows = ledger.where(F.col("date").isNotNull() & F.col("total").isNotNull())
    months = rows.groupBy("series", F.trunc("date", "month").alias("month")).agg(F.max_by("total", "date").alias("total"))
    before = Window.partitionBy("series").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    count = F.when(F.month("month") == 1, F.col("total")).when(follows, F.col("total") - F.lag("total").over(before))
    return months.select("series", "month", count.alias("homicides"))


def revisions(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """How recorded totals compare with what later pages say about the same day of the same year.

    A page also gives the totals that earlier years had reached by its month and day. The latest page that
    speaks of a ledger row gives its `revised` total. Rows of which no page speaks are left out, and so are
    totals for a 29 February that the earlier year did not have.
    """
    f = P.as_of(P.with_totals(pages)).where(F.size("ytd_years") == F.size("ytd_values"))
    told = f.select("series", "fetched_at", "page_id", "as_of", F.get("years", 0).alias("newest"), F.inline(
        F.arrays_zip(F.col("ytd_years").alias("year"), F.col("ytd_values").alias("ytd"))))
    day = F.try_make_timestamp_ntz("year", F.month("as_of"), F.dayofmonth("as_of"), F.hour("as_of"), F.minute("as_of"), F.second("as_of"))
    earlier = told.where((F.col("year") < F.col("newest")) & F.col("ytd").isNotNull()).withColumn("date", day).where("date is not null")
    latest = earlier.groupBy("series", "date").agg(F.max_by("ytd", F.struct("fetched_at", "page_id", "ytd")).alias("revised"))
    return ledger.where("total is not null").join(latest, ["series", "date"]).select(
        "series", "date", F.col("total").alias("recorded"), "revised", (F.col("revised") - F.col("total")).alias("change"))


# ---------------------------------------------------------------- per-series summaries

def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest page of each series (greatest fetched_at, then higher page_id)."""
    return pages.groupBy("series").agg(F.max_by(F.struct(*pages.columns), F.struct("fetched_at", "page_id"))
                                       .alias("p")).select("p.*")


def latest_per_series(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    last = ledger.where(F.col("date").isNotNull()).groupBy("series").agg(
        F.max_by(F.struct("date", "total"), "date").alias("l"))
    last = last.select("series", F.col("l.date").alias("last_date"), F.col("l.total").alias("last_total"))
    lp = P.page_features(latest_pages(pages)).select(
        "series", F.col("api_total").alias("latest_year_ytd"),
        F.array_max("closed_years").alias("latest_closed_year"))
    return last.join(lp, "series", "full")


def year_end_forecast(pages: DataFrame) -> DataFrame:
    """Per series, from its latest page passing the length gate: ratio = sum(annual)/sum(ytd) over
    earlier years with both, and forecast = api_total * ratio for the newest year."""
    ok = P.aligned_lengths(pages).where("passed").select("page_id")
    latest = latest_pages(pages.join(ok, "page_id", "left_semi"))
    totals = P.year_totals(latest)
    newest = P.page_features(latest).select("page_id", F.get("years", 0).alias("newest"))
    t = totals.join(newest, "page_id")
    pairs = F.when((F.col("year") != F.col("newest")) & F.col("annual").isNotNull() & F.col("ytd").isNotNull(), 1)
    agg = t.groupBy("series", "page_id", "newest", "api_total").agg(
        F.count(pairs).cast("int").alias("training_years"),
        F.sum(F.when(pairs == 1, F.col("annual"))).alias("sa"),
        F.sum(F.when(pairs == 1, F.col("ytd"))).alias("sy"),
    )
    ratio = F.when((F.col("training_years") > 0) & (F.col("sy") != 0), F.col("sa") / F.col("sy"))
    return agg.select(
        "series", F.col("newest").alias("year"), F.col("api_total").alias("ytd"), "training_years",
        ratio.alias("ratio"), (F.col("api_total") * ratio).alias("forecast"))
