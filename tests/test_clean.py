"""Cleaning expressions on small made-up rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from blockwatch.functions import clean as C


def one_col(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_key(spark):
    got = one_col(spark, ["200000000001.0", "007", " 202401000001 ", "", "abc", None, "123456789012345"],
                  "string", C.canonical_key)
    assert got == ["200000000001", "7", "202401000001", None, None, None, "123456789012345"]


def test_event_time_midnight_and_no_dst_shift(spark):
    rows = [("2024-03-05T00:00:00Z", "<Null>"), ("2024-03-05T00:00:00-05:00", None),
            ("2024-03-10T00:00:00Z", "02:30:00"), ("2023-02-30T00:00:00Z", "01:00:00"), (None, "01:00:00")]
    df = spark.createDataFrame(rows, "d string, t string").select(C.event_time("d", "t").alias("e"))
    df = df.select("e", C.published_date_text("e").alias("txt"))
    got = [(r.e, r.txt) for r in df.collect()]
    assert got[0] == (dt.datetime(2024, 3, 5), "2024/03/05 00:00:00")
    assert got[1][0] == dt.datetime(2024, 3, 5)
    assert got[2] == (dt.datetime(2024, 3, 10, 2, 30), "2024/03/10 02:30:00")
    assert got[3][0] is None and got[4][0] is None


def test_race_category(spark):
    rows = [("W", 1), (None, 1), ("B", None), ("I", 0), ("b", 0), (" W", 0), ("A", 0)]
    df = spark.createDataFrame(rows, "race string, latino int")
    got = [r[0] for r in df.select(C.race_category("race", "latino")).collect()]
    assert got == ["H", "H", "B", "Other/Unknown", "Other/Unknown", "Other/Unknown", "A"]


def test_age_group_bounds(spark):
    ages = ["17", "17.5", "30", "45", "46", "NaN", "UNK", None, " 12 "]
    df = spark.createDataFrame([(a,) for a in ages], "age string").withColumn("n", C.age_number("age"))
    got = [r[0] for r in df.select(C.age_group("n")).collect()]
    assert got == ["Younger than 18", "18 to 30", "18 to 30", "31 to 45", "Older than 45", "Unknown",
                   "Unknown", "Unknown", "Younger than 18"]


def test_fatal_flag_never_null(spark):
    assert one_col(spark, [1, 0, None, 2], "int", C.fatal_flag) == [True, False, False, False]


def test_hundred_block_floors(spark):
    assert one_col(spark, [0, 99, 100, 1299, -50, None], "bigint", C.hundred_block) == [0, 0, 100, 1200, -100, None]


def test_numeric_labels(spark):
    rows = [("zip_code", "192.0"), ("police_district", "12.7"), ("house_district", "x"),
            ("neighborhood", "Crête Torwell  "), ("school_name", "192.0")]
    df = spark.createDataFrame(rows, "layer string, label string")
    got = [r[0] for r in df.select(C.normalised_label("layer", "label")).collect()]
    assert got == ["192", "12", None, "Crête Torwell  ", "192.0"]
