"""Regular-expression extraction from stored HTML pages, evaluated in the JVM per row.

Only the markup the statistics page uses is understood: tables inside the element with id
`stats-content`, their thead/tbody sections, rows and th/td cells. Tag case, attributes and line
breaks between tags do not matter.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS_START = r"(?is)<div\b[^>]*\bid\s*=\s*[\"']?stats-content[\"']?[^>]*>(.*)$"
TABLE = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<(t[hd])\b[^>]*>(.*?)</t[hd]\s*>"

# English month names, January first.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]

# A character reference: decimal, hexadecimal or named.
REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stats_tables(html) -> Column:
    """array<string>: inner markup of each table inside the stats-content element, in order."""
    return F.regexp_extract_all(stats_block(html), F.lit(TABLE), 1)


def stats_block(html) -> Column:
    """Inner markup of the stats-content element, up to the closing tag that matches its own."""
    pieces = F.split(F.regexp_extract(_c(html), STATS_START, 1), r"(?i)(?=<div\b|</div\s*>)")

    def step(state: Column, piece: Column) -> Column:
        opened = F.when(piece.rlike(r"(?i)^<div\b"), 1).when(piece.rlike(r"(?i)^</div\s*>"), -1).otherwise(0)
        depth = F.when(state["depth"] > 0, state["depth"] + opened).otherwise(0)
        text = F.when(depth > 0, F.concat(state["text"], piece)).otherwise(state["text"])
        return F.struct(depth.alias("depth"), text.alias("text"))

    start = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(pieces, start, step, lambda s: s["text"])


def section(table, name: str) -> Column:
    """Inner markup of every `name` section (thead or tbody) of a table, joined in order."""
    pattern = rf"(?is)<{name}\b[^>]*>(.*?)</{name}\s*>"
    return F.array_join(F.regexp_extract_all(_c(table), F.lit(pattern), 1), "")


def rows(markup) -> Column:
    return F.regexp_extract_all(_c(markup), F.lit(ROW), 1)


def cells(row_markup) -> Column:
    """array<struct<tag, text>> of the th/td cells of one row, in order."""
    whole = F.regexp_extract_all(_c(row_markup), F.lit(CELL), 0)
    return F.transform(whole, lambda m: F.struct(
        F.lower(F.regexp_extract(m, r"(?is)^<(t[hd])", 1)).alias("tag"),
        cell_text(F.regexp_extract(m, r"(?is)^<t[hd]\b[^>]*>(.*)</t[hd]\s*>$", 1)).alias("text"),
    ))


def cell_text(inner) -> Column:
    """Text content: inner tags removed, character references decoded once, white space kept.

    Named references are those of HTML 4, and `&apos;`. Unknown names stay as they are.
    """
    s = F.regexp_replace(_c(inner), r"<[^>]*>", "")
    known = F.create_map(*[F.lit(x) for pair in {**name2codepoint, "apos": 39}.items() for x in pair])
    refs = F.regexp_extract_all(s, F.lit(REFERENCE), 1)

    def decoded(ref: Column) -> Column:
        code = (F.when(F.lower(ref).startswith("#x"), F.conv(F.substring(ref, 3, 8), 16, 10))
                .when(ref.startswith("#"), F.substring(ref, 2, 8)).cast("long"))
        code = F.coalesce(code, F.try_element_at(known, ref).cast("long"))
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.coalesce(char, F.concat(F.lit("&"), ref, F.lit(";")))

    joined = F.zip_with(F.split(s, REFERENCE, -1), F.transform(refs, decoded),
                        lambda text, char: F.concat(text, F.coalesce(char, F.lit(""))))
    return F.when(F.size(refs) == 0, s).otherwise(F.array_join(joined, ""))


def header_th_texts(table) -> Column:
    """Texts of th cells in the thead rows of a table, in page order."""
    return F.transform(
        F.filter(F.flatten(F.transform(rows(section(table, "thead")), cells)), lambda c: c["tag"] == "th"),
        lambda c: c["text"],
    )


def body_td_texts(table) -> Column:
    """Texts of td cells in the tbody rows of a table, in page order."""
    return F.transform(
        F.filter(F.flatten(F.transform(rows(section(table, "tbody")), cells)), lambda c: c["tag"] == "td"),
        lambda c: c["text"],
    )


def first_body_th(table) -> Column:
    """Text of the first th cell of the first tbody row."""
    first_row = F.get(rows(section(table, "tbody")), 0)
    return F.get(F.transform(F.filter(cells(first_row), lambda c: c["tag"] == "th"), lambda c: c["text"]), 0)


def year_values(texts) -> Column:
    """Header texts starting with '2', read as integers, in order."""
    return F.transform(F.filter(_c(texts), lambda t: t.startswith("2")), lambda t: F.trim(t).try_cast("int"))


def non_empty(texts) -> Column:
    return F.filter(_c(texts), lambda t: t.rlike(r"\S"))


def month_day_timestamp(text, year) -> Column:
    """'March 5' (any case) in `year` at 11:59:00 as timestamp_ntz; null if it does not parse."""
    pattern = r"^\s*([A-Za-z]+)\s+([0-9]{1,2})\s*$"
    name = F.lower(F.regexp_extract(_c(text), pattern, 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")
    day = F.regexp_extract(_c(text), pattern, 2).try_cast("int")
    return F.when(
        _c(text).rlike(pattern) & (month > 0),
        F.try_make_timestamp_ntz(_c(year), month, day, F.lit(11), F.lit(59), F.lit(0)),
    )
