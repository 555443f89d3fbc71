"""Hot-spot clusters, addresses and recorded totals against direct computations. All rows are made up."""

import datetime as dt
import math
import random

import numpy as np

from blockwatch.functions import geometry as G
from blockwatch.operators import ledger as L
from blockwatch.operators.clusters import hot_spot_clusters, poisson_tail
from blockwatch.operators.locations import locate_by_address, repair_accuracy
from tests.test_pages_ledger import PAGE, pages


def chance(least, mean):
    """The Poisson tail from logarithms of its terms, added up one by one."""
    terms = [math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(least, least + 2000)] if mean else []
    return 1.0 if least <= 0 else math.fsum(terms)


def test_poisson_tail():
    cases = [(0, 0.0), (0, 5.0), (1, 0.3), (3, 3.0), (4, 3.0), (40, 3.0), (90, 120.0), (150, 120.0), (700, 600.5)]
    got = poisson_tail(np.array([k for k, _ in cases]), np.array([mean for _, mean in cases]))
    for value, case in zip(got, cases):
        assert math.isclose(value, chance(*case), rel_tol=1e-9), case


def test_clusters_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [(str(k), rng.uniform(0, 20_000), rng.uniform(-9_000, 9_000), rng.choice([0, 0, 0, 1, 2])) for k in range(400)]
    rows += [(str(400 + k), 30_000.0 + k * 100, 0.0, 6) for k in range(8)]  # a cluster
    rows += [("a", 60_000.0, 0.0, 1), ("b", 61_320.0, 0.0, 2), ("c", None, None, 3)]  # exactly at the limit; without a centre
    mean = sum(r[3] for r in rows) / len(rows)
    judged = []
    for r in rows:
        near = [o for o in rows if o is r or (None not in (r[1], o[1]) and math.hypot(r[1] - o[1], r[2] - o[2]) <= 1320)]
        judged.append((r[0], sum(o[3] for o in near), len(near) * mean))
    chances = sorted(chance(total, expected) for _, total, expected in judged)
    limit = max((p for r, p in enumerate(chances, 1) if p <= 0.05 * r / len(rows)), default=-1)
    want = {name: (total, round(expected, 9), chance(total, expected) <= limit * (1 + 1e-9)) for name, total, expected in judged}

    table = spark.createDataFrame(rows, "segment_id string, x double, y double, incidents long")
    got = {r.segment_id: (r.near_incidents, round(r.expected, 9), r.hot) for r in hot_spot_clusters(table).collect()}
    assert got == want and want["403"][2] and want["b"][0] == 3 and not want["c"][2]
    quiet = hot_spot_clusters(table.selectExpr("segment_id", "x", "y", "0L as incidents"))
    assert quiet.where("hot or near_incidents > 0").count() == 0


def test_addresses_name_their_block(spark):
    line = [(2_700_000.0, 240_000.0), (2_700_300.0, 240_000.0), (2_700_300.0, 240_100.0)]
    blocks = spark.createDataFrame(
        [(7, "N 5TH ST", 1400, line, 400.0), (5, "n  5th St ", 1400, line, 400.0), (8, "LONG RD", 0, line, 5200.0), (9, "ÉLAN ST", 100, line[:1], 10.0)],
        "segment_id long, street_name string, block_number long, geometry array<struct<x: double, y: double>>, length double")
    asked = ["1400 BLOCK N 5TH ST", "  1432  block n 5th  st ", "0 BLOCK LONG RD", "100 BLOCK ÉLAN ST", "100 BLOCK élan ST",
             "N 5TH ST & MAIN ST", "BLOCK N 5TH ST", "99999999999999999999 BLOCK N 5TH ST", "", None, "1400 BLOCK N 5TH ST"]
    victims = spark.createDataFrame(list(enumerate(asked)), "cartodb_id long, location string")
    found = locate_by_address(victims, blocks)
    assert found.columns == ["cartodb_id", "segment_id", "street_name", "block_number", "geometry"]
    got = {r.cartodb_id: r.segment_id for r in found.collect()}
    assert got == {k: {0: "5", 1: "5", 3: "9", 10: "5"}.get(k) for k in range(len(asked))}
    feet = G.project_point("geometry")
    x, y = found.where("cartodb_id = 0").select(feet["x"], feet["y"]).first()
    on_line = min(math.hypot(x - min(max(x, a[0]), b[0]), y - min(max(y, a[1]), b[1])) for a, b in zip(line, line[1:]))
    assert on_line < 0.1


def test_repair_errors_have_exact_percentiles(spark):
    rng = random.Random(3)
    at = lambda shift: (-75.16 + shift, 39.95)
    point = "geometry struct<x: double, y: double>"
    shifts = [rng.choice([0.0, rng.random() / 100]) for _ in range(41)]
    victims = [(k, str(k), 2020 if k % 3 else None, at(0)) for k in range(41)] + [(90, None, 2020, at(0)), (91, "5", 2020, None), (92, "none", 2021, at(0))]
    incidents = [(k, f"{k}.0", at(shift)) for k, shift in enumerate(shifts)] + [(-1, "7", None), (99, "7", at(5))]
    got = {r.year: r for r in repair_accuracy(spark.createDataFrame(victims, f"cartodb_id long, key string, year int, {point}"),
                                              spark.createDataFrame(incidents, f"cartodb_id long, dc_key string, {point}")).collect()}
    moved = spark.createDataFrame([(k, at(0), at(s)) for k, s in enumerate(shifts)], "k long, a struct<x: double, y: double>, b struct<x: double, y: double>")
    a, b = G.project_point("a"), G.project_point("b")
    feet = {r[0]: math.hypot(r[1] - r[3], r[2] - r[4]) for r in moved.select("k", a["x"], a["y"], b["x"], b["y"]).collect()}
    assert set(got) == {2020, None}
    for year, ks in ((2020, [k for k in feet if k % 3]), (None, [k for k in feet if not k % 3])):
        errors = [feet[k] for k in ks]
        assert got[year].compared == len(errors)
        assert np.allclose([got[year].median_ft, got[year].p90_ft], np.percentile(errors, [50, 90]), atol=1e-6)


def test_later_pages_revise_recorded_totals(spark):
    day = lambda year, month=3, at=5: dt.datetime(year, month, at, 11, 59)
    leap = PAGE.replace("March 5", "February 29")
    told = pages(spark, [(1, "S", dt.datetime(2024, 3, 6), PAGE, 18), (2, "S", dt.datetime(2024, 3, 6), PAGE.replace(">20<", ">22<"), 18),
                         (3, "S", dt.datetime(2024, 3, 1), PAGE.replace(">25<", ">99<"), 18), (4, "s", dt.datetime(2024, 3, 9), PAGE, 18),
                         (5, "S", dt.datetime(2024, 3, 1), leap, 18)])
    ledger = spark.createDataFrame([("S", day(2024), 18), ("S", day(2023), 21), ("S", day(2022), 25), ("S", day(2023, 3, 1), 19), ("s", day(2022), None), ("S", None, 4)],
                                   "series string, date timestamp_ntz, total long")
    got = sorted(tuple(r) for r in L.revisions(ledger, told).collect())
    assert got == [("S", day(2022), 25, 25, 0), ("S", day(2023), 21, 22, 1)]
