"""Statistics pages and the ledger, on a small made-up page and made-up ledger rows."""

import datetime as dt

from blockwatch.operators import ledger as L
from blockwatch.operators import pages as P

# A made-up statistics page in the shape the extractors expect.
PAGE = """<html><body><nav>x</nav><div id="stats-content">
<table><thead><tr><th>Date</th><th>2024</th><th>Change</th><th>2023</th><th>2022</th></tr></thead>
<tbody><tr><th>March 5</th><td></td><td>-10%</td><td>20</td><td>25</td></tr></tbody></table>
<TABLE class="stats"><THEAD><tr><th>Year</th><th>2023</th><th>2022</th><th>2021</th></tr></THEAD>
<tbody><tr><td></td><td>100</td><td>120</td><td>130</td></tr></tbody></TABLE>
</div><footer>2099 &amp; more</footer></body></html>"""

BLANK = PAGE.replace("<td>20</td>", "<td> </td>")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, series string, fetched_at timestamp_ntz, html string, "
                                       "api_total bigint")


def test_fixture_page_totals(spark):
    df = pages(spark, [(1, "S", dt.datetime(2024, 3, 6, 11, 0), PAGE, 18)])
    got = {(r.year, r.annual, r.ytd) for r in P.year_totals(df).collect()}
    assert got == {(2024, None, 18), (2023, 100, 20), (2022, 120, 25), (2021, 130, None)}
    assert P.page_as_of(df).first().as_of == dt.datetime(2024, 3, 5, 11, 59)
    assert [(r.year, r.rank) for r in P.page_years(df).orderBy("rank").collect()] == \
        [(2024, 1), (2023, 2), (2022, 3), (2021, 4)]
    gate = P.aligned_lengths(df).first()
    assert (gate.annual_years, gate.annual_values, gate.ytd_years, gate.ytd_values, gate.passed) == (3, 3, 3, 3, True)


def test_blank_ytd_cell_fails_lengths(spark):
    df = pages(spark, [(2, "S", dt.datetime(2024, 3, 6), BLANK, 18)])
    assert not P.aligned_lengths(df).first().passed
    assert P.page_ytd_totals(df).count() == 0


def test_cells_decode_and_positions(spark):
    page = PAGE.replace("<th>Date</th>", "<th>D&amp;t&#233;<b>!</b></th>")
    df = pages(spark, [(3, "S", dt.datetime(2024, 3, 6), page, 1)])
    cells = P.page_table_cells(df)
    first = cells.where("table_no = 0 and section = 'thead' and pos = 0").first()
    assert first.text == "D&té!" and first.tag == "th"
    assert cells.where("table_no = 1").count() == 8
    assert pages(spark, [(4, "S", dt.datetime(2024, 3, 6), "<p>none</p>", 1)]).transform(P.page_table_cells).count() == 0


def test_rollover_gate(spark):
    df = pages(spark, [(1, "S", dt.datetime(2024, 3, 6), PAGE, 18), (2, "S", dt.datetime(2025, 1, 2), PAGE, 1)])
    got = {r.page_id: r.passed for r in L.year_rollover(df).collect()}
    assert got == {1: True, 2: False}


def ledger(spark, rows):
    df = spark.createDataFrame(rows, "series string, date string, total bigint")
    return L.parse_ledger(df)


def test_upsert_latest_page_wins(spark):
    stored = ledger(spark, [("S", "2024-03-05 11:59:00", 10), ("S", "2024-03-04 11:59:00", 9)])
    cands = spark.createDataFrame(
        [(1, "S", dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 5, 11, 59), 17),
         (2, "S", dt.datetime(2024, 3, 7), dt.datetime(2024, 3, 5, 11, 59), 18)],
        "page_id bigint, series string, fetched_at timestamp_ntz, as_of timestamp_ntz, total bigint")
    once = {(r.date, r.total) for r in L.ledger_upsert(stored, cands).collect()}
    assert once == {(dt.datetime(2024, 3, 5, 11, 59), 18), (dt.datetime(2024, 3, 4, 11, 59), 9)}
    twice = L.ledger_upsert(L.ledger_upsert(stored, cands), cands)
    assert {(r.date, r.total) for r in twice.collect()} == once


def test_monotonic_gate(spark):
    stored = ledger(spark, [("S", "2024-06-01 11:59:00", 257), ("S", "2024-12-31 11:59:00", 498)])
    cands = spark.createDataFrame(
        [(1, "S", dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 2, 11, 59), 256),
         (2, "S", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1, 11, 59), 4),
         (3, "S", dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 2, 11, 59), None),
         (4, "S", dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 1, 11, 59), 1)],
        "page_id bigint, series string, fetched_at timestamp_ntz, as_of timestamp_ntz, total bigint")
    got = {r.page_id: r.passed for r in L.monotonic_gate(stored, cands).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True}
    assert all(r.passed for r in L.monotonic_gate(stored, cands, force=True).collect())


def test_previous_total_pairs_rows(spark):
    led = ledger(spark, [("S", "2024-01-02 11:59:00", 2), ("S", "2023-12-31 11:59:00", 400),
                         ("S", "2024-01-05 11:59:00", 3)])
    got = {r.total: (r.prev_total, r.same_year) for r in L.previous_total(led).collect()}
    assert got == {400: (None, False), 2: (400, False), 3: (2, True)}


def test_apply_pages_is_repeatable(spark, sf001):
    from blockwatch import jobs
    a = {tuple(r) for r in jobs.daily_homicide_update(spark, sf001).collect()}
    b = {tuple(r) for r in jobs.daily_homicide_update(spark, sf001).collect()}
    assert a == b and len(a) > 0


def test_every_page_is_accepted_or_rejected_once(spark, sf001):
    from blockwatch import jobs
    t = jobs._t(spark, sf001)
    applied = L.apply_pages(L.parse_ledger(t.homicide_ledger), t.stat_pages).where("kind <> 'ledger'")
    decided = [(r.kind, r.page_id) for r in applied.select("kind", "page_id").collect()]
    assert sorted(p for _, p in decided) == sorted(r.page_id for r in t.stat_pages.select("page_id").collect())
    rejected = jobs.rejected_pages(spark, sf001).collect()
    assert {r.page_id for r in rejected} == {p for k, p in decided if k == "rejected"}
    gates = {"gate_year_rollover", "gate_aligned_lengths", "page_as_of", "gate_monotonic_total"}
    assert all(r.gate in gates for r in rejected)
