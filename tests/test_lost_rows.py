"""Rows and tables that must not get lost in silence. All inputs are made up for these tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.functions import html as H
from blockwatch.operators import ledger as L
from blockwatch.operators import quality as Q
from blockwatch.operators import reports as R
from blockwatch.operators.stored import stored_table
from blockwatch.session import shared_dir
from blockwatch.sources.files import read_yearly_archive


def test_unreadable_date_stays_null_and_fails_the_contract(spark):
    rows = spark.createDataFrame([("soon", "10:00:00"), ("2024-03-05T00:00:00Z", None)], "d string, t string")
    dated = rows.select(C.published_date_text(C.event_time("d", "t")).alias("date"))
    assert [r.date for r in dated.collect()] == [None, "2024/03/05 00:00:00"]
    full = dated.selectExpr("'1' dc_key", "'M' sex", "date", "'H' race", "'Unknown' age_group", "named_struct('x', 1D, 'y', 1D) geometry")
    broken = {r.rule: r.violations for r in Q.contract(full).collect()}
    assert broken.pop("null_date") == 1 and set(broken.values()) == {0}


def test_age_takes_decimal_numbers_only(spark):
    texts = ["12", " 17.5 ", ".5", "1e1", "12d", "12f", "0x1p3", "NaN", "Infinity", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "age string")
    assert [r.age for r in rows.select(C.age_number("age").alias("age")).collect()] == [12.0, 17.5, 0.5, 10.0] + [None] * 7


def test_tables_in_nested_divs_and_references_decoded_once(spark):
    page = ("<div id='stats-content'><div class=a><div>x</div><table><tr><td>1</td></tr></table></div>"
            "<table><tr><td>2</td></tr></table></div><table>outside</table>")
    row = spark.createDataFrame([(page, "a&#38;lt;b &eacute;&amp;&nbsp;&#x41; &nosuch;")], "html string, cell string").select(
        F.size(H.stats_tables("html")).alias("n"), H.cell_text("cell").alias("text")).first()
    assert tuple(row) == (2, "a&lt;b é&\xa0A &nosuch;")


def test_archive_of_one_line_and_broken_archive(spark, tmp_path):
    feature = '{"type": "Feature", "properties": {"dc_key": "%d"}, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}}'
    folder = tmp_path / "archive" / "year=2024"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{"type": "FeatureCollection", "features": [%s, %s]}' % (feature % 1, feature % 2))
    rows = read_yearly_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted((r.dc_key, r.geometry.x, r.year) for r in rows) == [("1", 1.0, 2024), ("2", 1.0, 2024)]
    (folder / "b.json").write_text('{"type":\n"FeatureCollection"')
    with pytest.raises(Exception, match="neither a feature"):
        read_yearly_archive(spark, str(tmp_path / "archive")).collect()


def test_ledger_keeps_rows_without_a_date(spark):
    stored = L.parse_ledger(spark.createDataFrame([("a", "2024-01-02 11:59:00", 3), ("a", "some day", 7)], "series string, date string, total long"))
    none = spark.createDataFrame([], "series string, as_of timestamp_ntz, total long, fetched_at timestamp_ntz, page_id long")
    assert sorted(r.total for r in L.ledger_upsert(stored, none).collect()) == [3, 7]


def test_interrupted_table_is_built_again_and_versions_are_apart(spark):
    name, source = f"trial-{uuid.uuid4().hex}", spark.range(3)
    build = lambda n: lambda: source.withColumn("n", F.lit(n))
    first = stored_table(name, [source], build(1), version=901)
    # An interrupted write leaves a folder without Spark's mark of success.
    folder = first.inputFiles()[0].rsplit("/", 2)[0].replace("file://", "").replace("v901", "v902")
    import os
    os.makedirs(f"{folder}/cut-short/_temporary")
    assert shared_dir(spark).replace("file:", "").strip("/") in folder
    assert {r.n for r in stored_table(name, [source], build(2), version=902).collect()} == {2}
    assert {r.n for r in stored_table(name, [source], build(3), version=901).collect()} == {1}


def test_archive_changes_and_area_rates(spark):
    feed = spark.createDataFrame([("1.0", 1), ("1", 0), ("2", 0), (None, 1)], "dc_key string, fatal int")
    old = spark.createDataFrame([("1", True), ("2", False), ("3", False)], "dc_key string, fatal boolean")
    assert sorted(map(tuple, R.archive_changes(feed, old).collect()), key=str) == [("1", 2, 1, 1, 1), ("3", 0, 1, 0, 0), (None, 1, 0, 1, 0)]
    counts = spark.createDataFrame([("a", "x", 2020, 4), ("a", "y", 2020, 1), ("a", "z", 2020, 1)], "layer string, label string, year int, victims long")
    people = spark.createDataFrame([("a", "x", 8), ("a", "y", 0)], "layer string, label string, population long")
    assert {r.label: r.rate for r in R.area_rates(counts, people).collect()} == {"x": 0.5, "y": None, "z": None}
