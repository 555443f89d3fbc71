"""Outbreaks against a comparison of all pairs, and joins with a very heavy key. All rows are made up."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from blockwatch.operators.outbreaks import outbreaks
from blockwatch.operators.spread import left_join_spread


def expected(rows):
    rows = [r for r in rows if r[3] is not None and r[4] is not None]
    group = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and math.hypot(a[4] - b[4], a[5] - b[5]) <= 400
             and abs(a[3] - b[3]) <= dt.timedelta(hours=336)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = []
    for name in set(group.values()):
        held = [r for r in rows if group[r[0]] == name]
        keys = {r[1] for r in held} - {None}
        if len(keys) > 1:
            found.append((name, len(keys), len(held), sum(r[2] for r in held), min(r[3] for r in held), max(r[3] for r in held)))
    return sorted(found)


def test_outbreaks_match_all_pairs(spark):
    rng = random.Random(8)
    start = dt.datetime(2023, 12, 20)
    when = lambda: start + dt.timedelta(minutes=rng.randrange(200 * 1440))
    rows = [(k, str(k // 2) if k % 9 else None, k % 4 == 0, when(), rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for k in range(300)]
    rows += [(k, str(k), False, when(), 9000.0, 9000.0) for k in range(300, 420)]  # a crowded default point
    rows += [(500, "a", True, start, 2e4, 0.0), (501, "b", True, start + dt.timedelta(hours=336), 2e4 + 400, 0.0),  # exactly at both limits
             (502, "c", True, start + dt.timedelta(hours=672, seconds=1), 2e4, 0.0), (503, "d", True, None, 2e4, 0.0), (504, "e", True, start, None, None)]
    table = spark.createDataFrame(rows, "cartodb_id long, key string, is_fatal boolean, event_time timestamp_ntz, x double, y double")
    got = sorted(tuple(r) for r in outbreaks(table).collect())
    assert got == expected(rows) and (500, 2, 2, 2) in [r[:4] for r in got]
    assert outbreaks(table.limit(0)).count() == 0


def test_a_heavy_key_is_spread_over_tasks(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 1.0).when(F.col("id") % 8 != 1, F.col("id").cast("double")).alias("x"))
    lookup = spark.createDataFrame([(1.0, "hot"), (3.0, "cold"), (-1.0, "unused")], "x double, name string")
    counts = rows.where("x is not null").groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = left_join_spread(rows, lookup, ["x"], counts, least=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.x, r.name) for r in joined if r.x is not None) == sorted(
        (k, 1.0, "hot") if k % 2 == 0 else (k, float(k), "cold" if k == 3 else None) for k in range(4000) if k % 2 == 0 or k % 8 != 1)
    assert len(joined) == 4000
    for kind in (lambda r: r.x == 1.0, lambda r: r.x is None):
        assert len({r.task for r in joined if kind(r)}) > 4
