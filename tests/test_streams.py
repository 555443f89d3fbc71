"""Streams: land a table in two parts, stop and restart from the checkpoint in between, and
compare the final result with the batch job over the whole table."""

import os
import tempfile

import pyarrow.parquet as pq

from blockwatch import jobs
from blockwatch.operators import courts as CO
from blockwatch.operators import victims as V
from blockwatch.sources.tables import SCHEMAS
from blockwatch.streaming import streams as ST


def land_in_two(table: str, data_dir: str, landing: str, order_by: str):
    """Copy a table into `landing` as two files; the second part holds the rows sorted first."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order_by)
    half = t.num_rows // 2
    late, early = t.slice(0, half), t.slice(half)
    return lambda part: pq.write_table(early if part == 1 else late,
                                       os.path.join(landing, f"{table}-{part}.parquet"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_court_results_exactly_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-courts-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    os.makedirs(landing)
    land = land_in_two("court_lookups", sf001, landing, "lookup_id")
    land(1)
    first = ST.court_lookups_stream(spark, landing, out, ck).count()
    land(2)
    final = ST.court_lookups_stream(spark, landing, out, ck)
    again = ST.court_lookups_stream(spark, landing, out, ck)
    assert first < final.count() == again.count()
    assert rows(final) == rows(CO.combine_shards(jobs._t(spark, sf001).court_lookups))


def test_first_points_take_later_lower_ids(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-incidents-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    os.makedirs(landing)
    land = land_in_two("crime_incidents", sf001, landing, "cartodb_id")
    land(1)
    ST.incidents_stream_first_point(spark, landing, out, ck)
    land(2)
    final = ST.incidents_stream_first_point(spark, landing, out, ck)
    want = V.first_incident(jobs._t(spark, sf001).crime_incidents, with_point=True)
    assert rows(final.select("dc_key", "cartodb_id", "geometry")) == rows(want)


def test_daily_counts_match_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-daily-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    os.makedirs(landing)
    land = land_in_two("shooting_victims", sf001, landing, "cartodb_id")
    land(1)
    ST.victims_stream_daily_counts(spark, landing, out, ck)
    land(2)
    final = ST.victims_stream_daily_counts(spark, landing, out, ck)
    assert rows(final) == rows(jobs.cumulative_daily_table(spark, sf001))


def test_ledger_stream_is_order_free(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-ledger-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    os.makedirs(landing)
    land = land_in_two("stat_pages", sf001, landing, "page_id")
    stored = jobs._t(spark, sf001).homicide_ledger
    land(1)
    ST.ledger_stream_upsert(spark, landing, stored, out, ck)
    land(2)
    final = ST.ledger_stream_upsert(spark, landing, stored, out, ck)
    whole = jobs.ledger_stream_upsert(spark, sf001)
    assert rows(final) == rows(whole)


def append_part(spark, table: str, landing: str, rows_: list[dict]):
    """Add made-up rows as one more part file to the table's folder in `landing`."""
    schema = SCHEMAS[table]
    data = [tuple(r.get(name) for name in schema.names) for r in rows_]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")


def test_court_results_from_a_folder_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="stream-courts-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    case = ("CP-1", "201", "T1", "2020-01-02", "Active", "CP")
    append_part(spark, "court_lookups", landing, [{"lookup_id": 1, "shard": 0, "dc_key": "201", "cases": [case, case]}])
    assert ST.court_lookups_stream(spark, landing, out, ck).count() == 2
    append_part(spark, "court_lookups", landing, [{"lookup_id": 2, "shard": 1, "dc_key": "202", "cases": [case]}])
    final = ST.court_lookups_stream(spark, landing, out, ck)
    assert rows(final.select("lookup_id", "case_no", "docket_number")) == [(1, 0, "CP-1"), (1, 1, "CP-1"), (2, 0, "CP-1")]


def test_first_points_from_a_folder_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="stream-incidents-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    append_part(spark, "crime_incidents", landing, [{"cartodb_id": 5, "dc_key": "201", "geometry": (1.0, 2.0)},
                                                    {"cartodb_id": 6, "dc_key": "202", "geometry": (3.0, 4.0)}])
    ST.incidents_stream_first_point(spark, landing, out, ck)
    append_part(spark, "crime_incidents", landing, [{"cartodb_id": 1, "dc_key": "201"},
                                                    {"cartodb_id": 2, "dc_key": "201.0", "geometry": (5.0, 6.0)}])
    final = ST.incidents_stream_first_point(spark, landing, out, ck)
    assert rows(final.select("dc_key", "cartodb_id", "geometry.x")) == [("201", 2, 5.0), ("202", 6, 3.0)]


def test_daily_counts_from_a_folder_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="stream-daily-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    append_part(spark, "shooting_victims", landing, [{"cartodb_id": 1, "date_": "2020-01-05", "time": "10:00:00"},
                                                     {"cartodb_id": 2, "date_": "2020-01-07", "time": "10:00:00"}])
    ST.victims_stream_daily_counts(spark, landing, out, ck)
    append_part(spark, "shooting_victims", landing, [{"cartodb_id": 3, "date_": "2020-01-05", "time": "11:00:00"}])
    final = ST.victims_stream_daily_counts(spark, landing, out, ck)
    assert rows(final.selectExpr("string(day)", "victims", "cumulative")) == [("2020-01-05", 2, 2), ("2020-01-07", 1, 3)]


def test_enrichment_from_a_folder_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="stream-enrich-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))

    def enrich(batch):
        return V.cleaned(batch).select("cartodb_id", "dc_key", "date")

    append_part(spark, "shooting_victims", landing, [
        {"cartodb_id": 1, "dc_key": "201", "date_": "2020-01-05", "time": "10:00:00"}])
    assert ST.victims_stream_enrich(spark, landing, out, ck, enrich).count() == 1
    append_part(spark, "shooting_victims", landing, [
        {"cartodb_id": 2, "dc_key": "202", "date_": "2019-03-04", "time": "11:00:00"}])
    final = ST.victims_stream_enrich(spark, landing, out, ck, enrich)
    assert rows(final.select("cartodb_id", "dc_key", "date")) == [
        (1, "201", "2020/01/05 10:00:00"), (2, "202", "2019/03/04 11:00:00")]


def test_enrichment_keeps_no_batch_in_memory(spark):
    base = tempfile.mkdtemp(prefix="stream-enrich-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    blocks = spark.createDataFrame(
        [(1, "MAIN ST", 100, 300.0, [(2690000.0, 240000.0), (2690300.0, 240000.0)])],
        "segment_id bigint, street_name string, block_number bigint, length double, geometry array<struct<x:double,y:double>>")

    def enrich(batch):
        return V.attach_blocks(V.cleaned(batch), blocks).select("cartodb_id", "date", "street_name")

    append_part(spark, "shooting_victims", landing, [
        {"cartodb_id": 1, "date_": "2020-01-05", "time": "10:00:00", "geometry": (-75.16, 39.95)}])
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    final = ST.victims_stream_enrich(spark, landing, out, ck, enrich)
    assert rows(final) == [(1, "2020/01/05 10:00:00", "MAIN ST")]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
