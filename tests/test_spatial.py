"""Spatial joins: exact edge cases on made-up shapes, and the grid search against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from blockwatch import jobs
from blockwatch.functions import geometry as G
from blockwatch.operators import spatial as SP
from blockwatch.operators import victims as V


def square(x0, y0, size):
    ring = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return [[{"x": float(x), "y": float(y)} for x, y in ring]]


def polygons(spark, rows):
    return spark.createDataFrame(rows, "layer string, feature_id bigint, label string, "
                                       "geometry array<array<array<struct<x: double, y: double>>>>")


def labels_for(spark, polys, points, cell=300.0):
    index = SP.polygon_index(polys, ["layer", "feature_id", "label"], cell=cell)
    pts = spark.createDataFrame(points, "pid int, x double, y double")
    out = SP.locate_points(pts, index, "x", "y", cell=cell).select(
        "pid", SP.first_hit_label("a").alias("a"))
    return {r.pid: r.a for r in out.collect()}


def test_edges_vertices_and_overlaps(spark):
    # Two made-up squares sharing the edge x = 1000; feature 2 overlaps feature 3.
    polys = polygons(spark, [
        ("a", 1, "one", [square(0, 0, 1000)]),
        ("a", 2, "two", [square(1000, 0, 1000)]),
        ("a", 3, "three", [square(1500, 500, 1000)]),
    ])
    pts = [(1, 500.0, 500.0), (2, 1000.0, 500.0), (3, 1000.0, 1000.0), (4, 1700.0, 700.0), (5, 5000.0, 5.0),
           (6, None, None), (7, 0.0, 0.0), (8, 2200.0, 1200.0)]
    got = labels_for(spark, polys, pts)
    assert got == {1: "one", 2: None, 3: None, 4: "two", 5: None, 6: None, 7: None, 8: "three"}



def test_shuffled_index_labels_like_broadcast(spark, monkeypatch):
    """An index too heavy to broadcast joins by shuffle on the cell, with the same labels."""
    polys = polygons(spark, [
        ("a", 1, "one", [square(0, 0, 1000)]),
        ("a", 2, "two", [square(1000, 0, 1000)]),
        ("a", 3, "three", [square(1500, 500, 1000)]),
    ])
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(
        [(500, 500), (1000, 500), (1700, 700), (2200, 1200), (5000, 5), (0, 0), (1999, 1)] * 3)]
    broadcast = labels_for(spark, polys, pts)
    monkeypatch.setattr(SP, "broadcast_if_light", lambda df, weight: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert labels_for(spark, polys, pts) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

def test_hole_goes_to_filling_feature(spark):
    outer = square(0, 0, 3000)[0]
    hole = square(1000, 1000, 1000)[0]
    polys = polygons(spark, [
        ("a", 5, "donut", [[outer, hole]]),
        ("a", 9, "filler", [square(1000, 1000, 1000)]),
    ])
    got = labels_for(spark, polys, [(1, 1500.0, 1500.0), (2, 500.0, 500.0), (3, 1000.0, 1500.0)])
    assert got == {1: "filler", 2: "donut", 3: None}


def test_multipart_feature(spark):
    polys = polygons(spark, [("a", 1, "pair", [square(0, 0, 100), square(5000, 5000, 100)])])
    got = labels_for(spark, polys, [(1, 50.0, 50.0), (2, 5050.0, 5050.0), (3, 2500.0, 2500.0)])
    assert got == {1: "pair", 2: "pair", 3: None}


def lines(spark, rows):
    return spark.createDataFrame(rows, "segment_id bigint, geometry array<struct<x: double, y: double>>")


def test_nearest_far_tie_and_empty(spark):
    blocks = lines(spark, [
        (7, [{"x": 0.0, "y": 0.0}, {"x": 100.0, "y": 0.0}]),
        (3, [{"x": 0.0, "y": 200.0}, {"x": 100.0, "y": 200.0}]),
    ])
    edges = V.block_edges(blocks)
    locs = spark.createDataFrame([(50.0, 100.0), (50.0, 5100.0), (50.0, 10.0), (1e7, -1e7)], "x double, y double")
    got = {(r.x, r.y): (r.line_id, round(r.distance, 6)) for r in SP.nearest_line(locs, edges).collect()}
    assert got[(50.0, 100.0)] == (3, 100.0)
    assert got[(50.0, 5100.0)] == (3, 4900.0)
    assert got[(50.0, 10.0)] == (7, 10.0)
    assert got[(1e7, -1e7)][0] == 7
    assert SP.nearest_line(locs, edges.limit(0)).count() == 0


def brute_force_nearest(points, segs):
    """For each (x, y): min distance to any segment, and the lowest id within 1e-6 of it."""
    ax, ay, bx, by, ids = (np.array(c, dtype=float) for c in zip(*segs))
    out = {}
    for px, py in points:
        vx, vy = bx - ax, by - ay
        l2 = vx * vx + vy * vy
        t = np.where(l2 > 0, ((px - ax) * vx + (py - ay) * vy) / np.where(l2 > 0, l2, 1), 0.0)
        t = np.clip(t, 0, 1)
        d = np.hypot(px - (ax + t * vx), py - (ay + t * vy))
        dmin = d.min()
        out[(px, py)] = (int(ids[d <= dmin + 1e-6].min()), dmin)
    return out


def test_nearest_block_matches_brute_force(spark, sf001):
    blocks = jobs.street_blocks(spark, sf001)
    edges = V.block_edges(blocks).collect()
    segs = [(e.ax, e.ay, e.bx, e.by, e.line_id) for e in edges]
    victims = V.point_locations(jobs._t(spark, sf001).shooting_victims.select("cartodb_id", "geometry"))
    pts = {(r.x, r.y) for r in victims.select("x", "y").collect()}
    want = brute_force_nearest(sorted(pts), segs)
    got = jobs.nearest_block(spark, sf001).join(victims.select("cartodb_id", "x", "y"), "cartodb_id").collect()
    assert len(got) == victims.count()
    for r in got:
        wid, wd = want[(r.x, r.y)]
        assert r.segment_id == wid and math.isclose(r.distance, wd, rel_tol=1e-9, abs_tol=1e-6)



def test_wide_search_matches_brute_force(spark):
    """Random short lines in a 30,000 ft square; points inside, in empty stretches, far outside
    on every side, and mirrored pairs of lines that tie."""
    rng = np.random.default_rng(7)
    starts = rng.uniform(0, 30_000, size=(300, 2))
    ends = starts + rng.uniform(-400, 400, size=(300, 2))
    rows = [(i, [{"x": float(a[0]), "y": float(a[1])}, {"x": float(b[0]), "y": float(b[1])}])
            for i, (a, b) in enumerate(zip(starts, ends))]
    rows += [(900, [{"x": -500.0, "y": 100.0}, {"x": -500.0, "y": 300.0}]),
             (901, [{"x": -700.0, "y": 100.0}, {"x": -700.0, "y": 300.0}])]
    edges = V.block_edges(lines(spark, rows))
    segs = [(e.ax, e.ay, e.bx, e.by, e.line_id) for e in edges.collect()]
    pts = [tuple(map(float, p)) for p in rng.uniform(-5_000, 35_000, size=(200, 2))]
    pts += [tuple(map(float, p)) for p in rng.uniform(-3e6, 3e6, size=(60, 2))]
    pts += [(-600.0, 200.0), (-600.0, 1e5), (15_000.0, -2e7), (4e8, 4e8), (0.0, 0.0)]
    locs = spark.createDataFrame(pts, "x double, y double")
    want = brute_force_nearest(pts, segs)
    got = SP.nearest_line(locs, edges, radius=200.0).collect()
    assert len(got) == len(set(pts))
    for r in got:
        wid, wd = want[(r.x, r.y)]
        assert r.line_id == wid and math.isclose(r.distance, wd, rel_tol=1e-9, abs_tol=1e-6)


def test_far_points_open_few_tiles(spark):
    """A slanted made-up street grid of 400 and of 6,400 tiles: the tiles a far point opens don't grow with it."""
    far = [(-1e6, 3e5), (2e6, 2e6), (5e5, -9e5), (-4e6, -1e6), (9e5, 4e5)]
    most = []
    for side in (20, 80):
        edges = spark.range(side * side).select(
            F.col("id").alias("line_id"), (F.col("id") % side * 2000.0).alias("u"), (F.floor(F.col("id") / side) * 2000.0).alias("v")).select(
            "line_id", (F.col("u") + 0.17 * F.col("v") + 300).alias("ax"), (F.col("v") - 0.17 * F.col("u") + 300).alias("ay")).select(
            "*", (F.col("ax") + 900).alias("bx"), (F.col("ay") - 150).alias("by"))
        tops = [(a, b) for a in SP._tops(0, 200_000, 4) for b in SP._tops(-50_000, 200_000, 4)]
        opened = SP.open_tiles(spark.createDataFrame(far, "x double, y double"), SP.tile_pyramid(SP.tile_edges(edges), 4), tops)
        most.append(max(r["count"] for r in opened.groupBy("x", "y").count().collect()))
    assert max(most) <= 8


def test_within_distance_matches_brute_force(spark, sf001):
    blocks = jobs.street_blocks(spark, sf001).select("segment_id", "geometry").collect()
    victims = V.point_locations(jobs._t(spark, sf001).shooting_victims.select("cartodb_id", "geometry")) \
        .select("cartodb_id", "x", "y").collect()
    want = set()
    for b in blocks:
        segs = [(p.x, p.y, q.x, q.y, b.segment_id) for p, q in zip(b.geometry, b.geometry[1:])]
        near = brute_force_nearest([(v.x, v.y) for v in victims], segs)
        for v in victims:
            if near[(v.x, v.y)][1] < 199.999999:
                want.add((v.cartodb_id, b.segment_id))
    got = {(r.cartodb_id, r.segment_id) for r in jobs.within_distance(spark, sf001).collect()}
    assert want <= got and all(p in want for p in got if p not in want) is True


def test_geo_enrich_keeps_rows(spark, sf001):
    res = jobs.gate_rows_preserved(spark, sf001).first()
    assert res.passed and res.rows_before == res.rows_after


def test_projection_check_values(spark):
    df = spark.createDataFrame([(-75.16, 39.95), (-77.75, 39 + 20 / 60)], "lon double, lat double")
    x, y = G.STATE_PLANE_FEET.forward(F.col("lon"), F.col("lat"))
    back = df.select(x.alias("x"), y.alias("y"))
    lon, lat = G.STATE_PLANE_FEET.inverse(F.col("x"), F.col("y"))
    rows = back.select("x", "y", lon.alias("lon"), lat.alias("lat")).collect()
    assert abs(rows[0].x - 2694545.215) < 0.01 and abs(rows[0].y - 235290.897) < 0.01
    assert abs(rows[1].x - 1968500.0) < 0.01 and abs(rows[1].y) < 0.01
    assert abs(rows[0].lon + 75.16) < 1e-9 and abs(rows[0].lat - 39.95) < 1e-9
