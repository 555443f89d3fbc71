"""Stored statistics pages: cells, years, as-of time and the annual and year-to-date totals.

Everything but `page_table_cells` is computed inside each page's row, so pages never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions import html as H


def page_table_cells(pages: DataFrame) -> DataFrame:
    """One row per th/td cell: page_id, table_no, section, row_no, tag, pos, text."""
    tables = pages.select("page_id", F.posexplode(H.stats_tables("html")).alias("table_no", "t"))
    sections = tables.select(
        "page_id", "table_no",
        F.explode(F.array(
            F.struct(F.lit("thead").alias("section"), H.section("t", "thead").alias("m")),
            F.struct(F.lit("tbody").alias("section"), H.section("t", "tbody").alias("m")),
        )).alias("s"),
    )
    rows = sections.select(
        "page_id", "table_no", "s.section", F.posexplode(H.rows("s.m")).alias("row_no", "r"))
    cells = rows.select(
        "page_id", "table_no", "section", "row_no", F.posexplode(H.cells("r")).alias("pos", "c"))
    return cells.select(
        "page_id", F.col("table_no").cast("int"), "section", F.col("row_no").cast("int"),
        F.col("c.tag").alias("tag"), F.col("pos").cast("int"), F.col("c.text").alias("text"))


def page_features(pages: DataFrame) -> DataFrame:
    """Per page, the arrays every extraction needs (computed once, in-row):

    ytd_years: table 0 header years in page order; ytd_cells: table 0 tbody td texts;
    closed_years: table 1 header years; annual_cells: table 1 tbody td texts;
    years: distinct header years of both tables, newest first; as_of_text: table 0's first
    tbody header text.
    """
    t = H.stats_tables("html")
    t0, t1 = F.get(t, 0), F.get(t, 1)
    out = (
        pages.withColumn("__t0", t0).withColumn("__t1", t1)
        .withColumn("ytd_years", F.coalesce(H.year_values(H.header_th_texts("__t0")), F.array().cast("array<int>")))
        .withColumn("ytd_cells", F.coalesce(H.body_td_texts("__t0"), F.array().cast("array<string>")))
        .withColumn("closed_years", F.coalesce(H.year_values(H.header_th_texts("__t1")), F.array().cast("array<int>")))
        .withColumn("annual_cells", F.coalesce(H.body_td_texts("__t1"), F.array().cast("array<string>")))
        .withColumn("as_of_text", H.first_body_th("__t0"))
        .drop("__t0", "__t1")
    )
    all_years = F.array_compact(F.array_union(F.col("ytd_years"), F.col("closed_years")))
    return out.withColumn("years", F.sort_array(F.array_distinct(all_years), asc=False))


def _ytd_values(f: DataFrame):
    n = F.size("ytd_years")
    k = F.least(F.greatest(n - 1, F.lit(0)), F.size("ytd_cells"))
    tail = F.when(k > 0, F.slice("ytd_cells", -k, k)).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(F.col("api_total")), F.transform(H.non_empty(tail), lambda s: F.trim(s).try_cast("long")))


def _annual_values(f: DataFrame):
    return F.transform(H.non_empty("annual_cells"), lambda s: F.trim(s).try_cast("long"))


def with_totals(pages: DataFrame) -> DataFrame:
    """page_features plus: annual_years (all years but the newest), annual_values, ytd_values."""
    f = page_features(pages)
    return (
        f.withColumn("annual_years", F.when(F.size("years") > 1, F.slice("years", 2, F.size("years")))
                     .otherwise(F.array().cast("array<int>")))
        .withColumn("annual_values", _annual_values(f))
        .withColumn("ytd_values", _ytd_values(f))
    )


def aligned_lengths(pages: DataFrame) -> DataFrame:
    """Gate: do the year and value counts of both tables agree? One row per page."""
    f = with_totals(pages)
    return f.select(
        "page_id",
        F.size("annual_years").cast("int").alias("annual_years"),
        F.size("annual_values").cast("int").alias("annual_values"),
        F.size("ytd_years").cast("int").alias("ytd_years"),
        F.size("ytd_values").cast("int").alias("ytd_values"),
    ).withColumn("passed", (F.col("annual_years") == F.col("annual_values"))
                 & (F.col("ytd_years") == F.col("ytd_values")))


def page_years(pages: DataFrame) -> DataFrame:
    f = page_features(pages)
    return f.select("page_id", F.posexplode("years").alias("rank", "year")) \
        .select("page_id", "year", (F.col("rank") + 1).cast("int").alias("rank"))


def as_of(f: DataFrame) -> DataFrame:
    """Adds `as_of`: the first tbody header's month and day in the page's newest year, 11:59:00."""
    return f.withColumn("as_of", H.month_day_timestamp("as_of_text", F.get("years", 0)))


def page_as_of(pages: DataFrame) -> DataFrame:
    return as_of(page_features(pages)).select("page_id", "as_of")


def page_annual_totals(pages: DataFrame) -> DataFrame:
    f = with_totals(pages).where(F.size("annual_years") == F.size("annual_values"))
    return f.select("page_id", F.inline(F.arrays_zip(
        F.col("annual_years").alias("year"), F.col("annual_values").alias("annual"))))


def page_ytd_totals(pages: DataFrame) -> DataFrame:
    f = with_totals(pages).where(F.size("ytd_years") == F.size("ytd_values"))
    return f.select("page_id", F.inline(F.arrays_zip(
        F.col("ytd_years").alias("year"), F.col("ytd_values").alias("ytd"))))


def year_totals(pages: DataFrame) -> DataFrame:
    """Per page passing the length gate: the full outer join on year of annual and ytd totals,
    done in-row as a union of both year lists (no shuffle). Columns: page_id, year, annual, ytd."""
    f = with_totals(pages).where(
        (F.size("annual_years") == F.size("annual_values")) & (F.size("ytd_years") == F.size("ytd_values")))
    annual = F.arrays_zip(F.col("annual_years").alias("y"), F.col("annual_values").alias("v"))
    ytd = F.arrays_zip(F.col("ytd_years").alias("y"), F.col("ytd_values").alias("v"))
    keys = F.array_distinct(F.concat("annual_years", "ytd_years"))

    def value_at(pairs, y):
        return F.get(F.filter(pairs, lambda p: p["y"] == y), 0)["v"]

    return f.select(
        "page_id", "series", "fetched_at", "api_total",
        F.explode(F.transform(keys, lambda y: F.struct(
            y.alias("year"), value_at(annual, y).alias("annual"), value_at(ytd, y).alias("ytd")))).alias("t"),
    ).select("page_id", "series", "fetched_at", "api_total", "t.year", "t.annual", "t.ytd")
