"""Block trends and repeat locations against brute-force counts over small made-up victims."""

from collections import Counter, defaultdict

from blockwatch.operators import reports as R

ATTACHED = "segment_id bigint, street_name string, block_number double, event_year int, fatal int"
LOCATED = "geometry struct<x: double, y: double>, event_year int, fatal int"


def brute_trend(rows):
    latest = max(r[3] for r in rows if r[3] is not None)
    counts, fatal, names = Counter(), Counter(), {}
    for seg, name, number, year, f in rows:
        if seg is None or year is None:
            continue
        counts[(seg, year)] += 1
        fatal[(seg, year)] += f == 1
        names[seg] = (name, int(number))
    out = {}
    for seg, year in list(counts):
        for y in (year, year + 1):
            if y <= latest:
                v, pv = counts.get((seg, y), 0), counts.get((seg, y - 1), 0)
                out[(seg, y)] = (*names[seg], v, fatal.get((seg, y), 0), pv, fatal.get((seg, y - 1), 0), v - pv)
    return out


def test_block_trend_matches_brute_force(spark):
    rows = [
        (1, "A ST", 100.0, 2020, 1), (1, "A ST", 100.0, 2020, 0), (1, "A ST", 100.0, 2020, 0),
        (1, "A ST", 100.0, 2022, 1),                      # a gap year: 2021 falls to zero, 2022 rises
        (2, "B AVE", 0.0, 2023, 0), (2, "B AVE", 0.0, 2023, 0),   # the latest year: no 2024 row
        (3, "C RD", 200.0, 2021, None), (3, "C RD", 200.0, 2021, 1),
        (None, None, None, 2021, 1),                      # no block matched
        (4, "D LN", 300.0, None, 1),                      # no event year
        (3, "C RD", 200.0, 2021, 1),                      # repeated row
    ]
    got = {(r.segment_id, r.year): (r.street_name, r.block_number, r.victims, r.fatal, r.prior_victims,
                                    r.prior_fatal, r.change)
           for r in R.block_trend(spark.createDataFrame(rows, ATTACHED)).collect()}
    assert got == brute_trend(rows)
    assert got[(1, 2021)] == ("A ST", 100, 0, 0, 3, 1, -3)
    assert (2, 2024) not in got


def test_repeat_locations_matches_brute_force(spark):
    p, q, r = {"x": -75.1, "y": 39.9}, {"x": -75.2, "y": 40.0}, {"x": -75.3, "y": 40.1}
    rows = [
        (p, 2019, 1), (p, 2019, 0), (p, 2021, 0), (p, 2024, 1),
        (q, 2020, 0), (q, 2020, 1),                       # one year only: not a repeat
        (r, 2018, 0), (r, None, 1), (r, 2022, 0),         # a row without a year is left out
        (None, 2019, 1), (None, 2020, 0),                 # no point
    ]
    years, victims, fatal = defaultdict(set), Counter(), Counter()
    for pt, year, f in rows:
        if pt is None or year is None:
            continue
        key = (pt["x"], pt["y"])
        years[key].add(year)
        victims[key] += 1
        fatal[key] += f == 1
    want = {k: (len(y), victims[k], fatal[k], min(y), max(y), sorted(y)) for k, y in years.items() if len(y) >= 2}
    out = R.repeat_locations(spark.createDataFrame(rows, LOCATED)).collect()
    got = {(o.lon, o.lat): (o.years, o.victims, o.fatal, o.first_year, o.last_year, o.year_list) for o in out}
    assert got == want
    assert R.repeat_locations(spark.createDataFrame(rows, LOCATED), min_years=3).count() == 1


def test_block_trend_totals_match_attached_victims(spark, sf001):
    from pyspark.sql import functions as F

    from blockwatch import jobs
    trend = jobs.block_trend(spark, sf001)
    per_block = {r.segment_id: (r.v, r.p) for r in trend.groupBy("segment_id").agg(
        F.sum("victims").alias("v"), F.sum("prior_victims").alias("p")).collect()}
    attached = jobs._attached(jobs._t(spark, sf001)).where("segment_id IS NOT NULL AND event_year IS NOT NULL")
    latest = attached.agg(F.max("event_year")).first()[0]
    want = {r.segment_id: (r.n, r.before) for r in attached.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_year") < latest).alias("before")).collect()}
    assert per_block == want
