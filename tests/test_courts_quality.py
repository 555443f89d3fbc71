"""Court keys, work lists and the victim gates, on made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from blockwatch.operators import courts as CO
from blockwatch.operators import quality as Q
from blockwatch.operators import victims as V


def keys(spark, n):
    return spark.createDataFrame([(f"k{i:03d}",) for i in range(n)], "dc_key string")


def test_worklist_sizes(spark):
    sizes = Counter(r.chunk for r in CO.key_worklist(keys(spark, 11), 3).collect())
    assert sorted(sizes.items()) == [(0, 4), (1, 4), (2, 3)]
    few = Counter(r.chunk for r in CO.key_worklist(keys(spark, 2), 4).collect())
    assert sorted(few.items()) == [(0, 1), (1, 1)]


def test_sample_exact_and_repeatable(spark):
    k = keys(spark, 50).union(keys(spark, 50)).union(spark.createDataFrame([(None,)], "dc_key string"))
    a = [r.dc_key for r in CO.sample_keys(k, 10, seed=3).collect()]
    b = [r.dc_key for r in CO.sample_keys(k.repartition(7), 10, seed=3).collect()]
    assert len(a) == len(set(a)) == 10 and sorted(a) == sorted(b)
    assert CO.sample_keys(k, 500).count() == 50


def test_court_flag_never_multiplies(spark):
    cases = "array<struct<docket_number: string, dc_number: string, otn: string, filing_date: string, " \
            "status: string, court_office: string>>"
    lookups = spark.createDataFrame([
        (1, 0, "202401000001", [("d1", "2401000001", None, None, None, None), ("d2", "2401000001", None, None, None, None)]),
        (2, 1, "202401000001", [("d3", "2401000001", None, None, None, None)]),
        (3, 1, "202401000002", [("d4", None, None, None, None, None)]),
    ], f"lookup_id bigint, shard int, dc_key string, cases {cases}")
    victims = spark.createDataFrame([(1, "202401000001"), (2, "202401000002"), (3, None)], "cartodb_id bigint, key string")
    got = {r.cartodb_id: r.has_court_case for r in V.flag_court_cases(victims, lookups).collect()}
    assert got == {1: True, 2: False, 3: False}
    assert CO.combine_shards(lookups).count() == 4


def test_row_drift_bounds(spark):
    def drift(new, old):
        return Q.row_drift(spark.range(new), spark.range(old)).first().passed
    assert drift(200, 100) and not drift(201, 100) and drift(90, 100) and not drift(89, 100)
    assert drift(5, 0)


def test_contract_rules(spark):
    rows = spark.createDataFrame(
        [("1", "M", "2024/01/01 00:00:00", "B", "Unknown", None),
         (None, None, "2024/01/01 00:00:00", "B", "Unknown", None),
         ("2.0", "F", None, "X", "old", (float("nan"), 1.0))],
        "dc_key string, sex string, date string, race string, age_group string, geometry struct<x: double, y: double>")
    got = {r.rule: r.violations for r in Q.contract(rows).collect()}
    assert got == {"null_key": 1, "key_ends_dot0": 1, "bad_sex": 1, "null_date": 1, "bad_race": 1,
                   "bad_age_group": 1, "bad_geometry": 1}
    assert Q.null_keys(rows.select("dc_key")).first().null_keys == 1
    assert rows.where(F.col("dc_key").isNull()).count() == 1
