"""The daily homicide refresh: check stored statistics pages, upsert their year-to-date totals
into the guarded ledger, and publish each series' year totals and a new ledger version."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.operators import ledger as L
from blockwatch.operators import pages as P
from blockwatch.operators.versions import current_version, publish_version
from blockwatch.session import cut_lineage
from blockwatch.sinks import files as FS
from blockwatch.sources.files import read_ledger_csv


@dataclass
class HomicideResult:
    ledger: DataFrame
    rejected: DataFrame
    accepted: DataFrame
    year_totals: DataFrame
    written: dict[str, str] = field(default_factory=dict)


def daily_homicide_update(pages: DataFrame, ledger_rows: DataFrame, out_dir: str | None,
                          force: bool = False) -> HomicideResult:
    """Apply pages per series in fetch order; publish year totals from each series' last accepted
    page, and the final ledger as the current version.

    With an `out_dir` that holds a ledger already, the refresh builds on its current version, and
    `ledger_rows` only serve the first run. Re-running with the same pages gives the same ledger, and a
    run that stops leaves the version before it current."""
    spark = pages.sparkSession
    last = current_version(spark, f"{out_dir}/ledger") if out_dir else None
    stored = read_ledger_csv(spark, last) if last else L.parse_ledger(ledger_rows)
    applied = cut_lineage(L.apply_pages(stored, pages, force))
    final = applied.where(F.col("kind") == "ledger").select("series", "date", "total")
    rejected = applied.where(F.col("kind") == "rejected").select("series", "page_id", "date", "total", "gate")
    accepted = applied.where(F.col("kind") == "accepted").select("series", "page_id")
    last = accepted.join(pages.select("page_id", "fetched_at"), "page_id").groupBy("series") \
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    totals = P.year_totals(pages.join(last.select("page_id"), "page_id", "left_semi")) \
        .select("series", "year", "annual", "ytd")
    result = HomicideResult(ledger=final, rejected=rejected, accepted=accepted, year_totals=totals)
    if out_dir:
        FS.write_year_totals(totals, f"{out_dir}/year_totals")
        result.written = {"year_totals": f"{out_dir}/year_totals", "ledger": publish_version(final, f"{out_dir}/ledger", FS.write_ledger_csv)}
    return result
