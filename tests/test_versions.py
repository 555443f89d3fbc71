"""Published versions: a stop at any step leaves the one before current, and the next run builds on it."""

import datetime as dt
import pathlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blockwatch.operators import ledger as L
from blockwatch.operators import reports as R
from blockwatch.operators import victims as V
from blockwatch.operators.versions import current_version, publish_changed_parts, publish_version, read_parts
from blockwatch.plans.courts import NoShardResults, court_shards_finalize, current_cases, weekly_court_update
from blockwatch.plans.homicides import daily_homicide_update
from blockwatch.sources.files import read_ledger_csv
from blockwatch.sources.tables import SCHEMAS
from tests.test_pages_ledger import PAGE, pages


def test_a_stop_leaves_the_last_version_current(spark, tmp_path):
    base = str(tmp_path / "table")
    assert current_version(spark, base) is None
    publish_version(spark.range(3), base)
    stopping = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        publish_version(stopping, base)
    assert spark.read.parquet(current_version(spark, base)).count() == 3
    built_on = spark.read.parquet(current_version(spark, base)).union(spark.range(10, 12))
    publish_version(built_on, base)
    assert spark.read.parquet(current_version(spark, base)).count() == 5


def test_the_next_refresh_builds_on_the_last_ledger(spark, tmp_path, monkeypatch):
    base = str(tmp_path / "homicides")
    first_rows = spark.createDataFrame([("S", "2024-03-01 11:59:00", 15)], "series string, date string, total bigint")
    day = lambda page_id, date, total: pages(spark, [(page_id, "S", dt.datetime(2024, 3, 9), PAGE.replace("March 5", date), total)])
    daily_homicide_update(day(1, "March 5", 18), first_rows, base)
    none = first_rows.limit(0)
    assert daily_homicide_update(day(2, "March 6", 17), none, base).rejected.count() == 1

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # stopped after the year totals, before the ledger
        patch.setattr("blockwatch.plans.homicides.publish_version", stop)
        with pytest.raises(KeyboardInterrupt):
            daily_homicide_update(day(3, "March 7", 19), none, base)
    assert read_ledger_csv(spark, current_version(spark, f"{base}/ledger")).count() == 2
    daily_homicide_update(day(3, "March 7", 19), none, base)
    final = read_ledger_csv(spark, current_version(spark, f"{base}/ledger"))
    assert [(r.date.day, r.total) for r in final.orderBy("date").collect()] == [(1, 15), (5, 18), (7, 19)]


def test_cases_stay_when_nothing_landed(spark, tmp_path):
    base = str(tmp_path / "cases")
    case = ("CP-1", "2401", None, None, None, None)
    lookups = spark.createDataFrame([(1, 0, "202401", dt.datetime(2024, 1, 1), [case, case])], SCHEMAS["court_lookups"])
    assert court_shards_finalize(lookups, base).count() == 2
    with pytest.raises(NoShardResults):
        court_shards_finalize(lookups.limit(0), base)
    court_shards_finalize(lookups.union(lookups), base)
    assert spark.read.parquet(current_version(spark, base)).count() == 4


def test_monthly_counts(spark):
    at = lambda y, m, d: dt.datetime(y, m, d, 11, 59)
    rows = [("S", at(2024, 1, 9), 3), ("S", at(2024, 1, 31), 10), ("S", at(2024, 2, 3), 12), ("S", at(2024, 2, 20), 9), ("S", at(2024, 4, 1), 30),
            ("S", at(2024, 4, 2), None), ("S", None, 99), ("S", at(2024, 12, 31), 80), ("S", at(2025, 1, 1), 1), ("T", at(2024, 2, 1), 5)]
    got = L.monthly_counts(spark.createDataFrame(rows, "series string, date timestamp_ntz, total bigint")).collect()
    assert {(r.series, r.month.year, r.month.month): r.homicides for r in got} == {
        ("S", 2024, 1): 10, ("S", 2024, 2): -1, ("S", 2024, 4): None, ("S", 2024, 12): None, ("S", 2025, 1): 1, ("T", 2024, 2): None}


def test_late_rows_rewrite_their_year_only(spark, tmp_path):
    base = str(tmp_path / "by_year")
    days = lambda *rows: R.cumulative(spark.createDataFrame([(dt.date(*day), n) for day, n in rows], "day date, victims long"))
    publish = lambda df: publish_changed_parts(df, base, "year", R.CUMULATIVE_SCHEMA)
    stored = lambda: [tuple(r) for r in read_parts(spark, base, R.CUMULATIVE_SCHEMA).orderBy("day").collect()]
    first = [((2022, 5, 1), 2), ((2023, 1, 1), 1), ((2023, 2, 1), 4)]
    assert stored() == []
    publish(days(*first))
    assert publish(days(*first)) is None
    late = publish(days(*first, ((2023, 1, 9), 3)))
    assert [p.name for p in sorted(pathlib.Path(late.removeprefix("file:")).glob("part=*"))] == ["part=2023"]
    assert stored() == [(dt.date(2022, 5, 1), 2022, 2, 2), (dt.date(2023, 1, 1), 2023, 1, 1),
                        (dt.date(2023, 1, 9), 2023, 3, 4), (dt.date(2023, 2, 1), 2023, 4, 8)]
    publish(days(((2022, 5, 1), 2)))
    assert stored() == [(dt.date(2022, 5, 1), 2022, 2, 2)]
    publish(days())
    assert stored() == []


def test_the_next_refresh_finds_the_weekly_cases(spark, tmp_path):
    base = str(tmp_path / "courts")
    published = spark.createDataFrame([("202401",), ("202401",), ("202402",), (None,)], "dc_key string")
    case = ("CP-1", "2401", None, None, None, None)
    lookups = spark.createDataFrame([(1, 0, "202401", dt.datetime(2024, 1, 1), [case, case]), (2, 0, "202401", dt.datetime(2024, 1, 8), [case]),
                                     (3, 1, "202409", dt.datetime(2024, 1, 8), [("CP-2", "2409", None, None, None, None)])], SCHEMAS["court_lookups"])
    with pytest.raises(NoShardResults):
        weekly_court_update(published, lookups.limit(0), base)
    assert current_cases(spark, base) is None and spark.read.option("header", True).csv(f"{base}/worklist").count() == 2
    got = sorted(tuple(r) for r in weekly_court_update(published, lookups, base).collect())
    assert got == [("202401", 2, 1, dt.datetime(2024, 1, 8)), ("202402", 0, 0, None)]
    with pytest.raises(NoShardResults):
        weekly_court_update(published, lookups.limit(0), base)
    cases = current_cases(spark, base)
    assert cases.count() == 4 and sorted(r[0] for r in V.case_keys(cases).collect()) == ["202401", "202409"]
