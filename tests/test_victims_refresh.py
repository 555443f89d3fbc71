"""The victim refresh from feed to year files, and the gates that stop it."""

import os

import pytest
from pyspark.sql import functions as F

from blockwatch import jobs
from blockwatch.__main__ import main
from blockwatch.operators import quality as Q
from blockwatch.plans.victims import daily_victims_update, record_outcome
from blockwatch.session import written
from blockwatch.sources.files import read_yearly_archive


def test_observed_counts_equal_the_gates(spark):
    rows = spark.createDataFrame(
        [("1", "M", "2024/01/01 00:00:00", "B", "Unknown", None), (None, None, None, "B", "Unknown", None),
         ("2.0", "F", None, "X", "old", (float("nan"), 1.0))],
        "dc_key string, sex string, date string, race string, age_group string, geometry struct<x: double, y: double>")
    measured, seen = Q.observed(rows.repartition(3))
    assert written(measured, "observed").count() == 3
    assert seen.get == {"rows": 3, "broken_rows": 2, **{r.rule: r.violations for r in Q.contract(rows).collect()}}


def test_gates_decide_before_anything_is_published(spark, sf0001, tmp_path):
    inputs = jobs._victim_inputs(jobs._t(spark, sf0001))
    done = daily_victims_update(inputs, str(tmp_path / "published"))
    assert done.failures == [] and set(done.written) == {"geojson", "gzip", "manifest"}
    assert read_yearly_archive(spark, done.written["geojson"]).count() == done.rows.count() == inputs.victims.count()

    # Corrupted for the test: one victim loses sex and key.
    lost = F.col("cartodb_id") == inputs.victims.agg(F.min("cartodb_id")).first()[0]
    inputs.victims = inputs.victims.withColumns({c: F.when(~lost, F.col(c)) for c in ("sex", "dc_key")})
    gated = daily_victims_update(inputs, str(tmp_path / "gated"))
    assert [f.split(":")[0] for f in gated.failures] == ["gate_null_keys", "gate_contract"] and "'bad_sex': 1" in gated.failures[1]
    assert gated.rows.count() == done.rows.count() and not gated.written
    assert not os.path.exists(tmp_path / "gated")

    log = str(tmp_path / "log")
    assert record_outcome(done, log).where("passed and published").count() == 4
    rows = inputs.victims.count() - inputs.published.count()
    outcome = {r.gate: (r.observed, r.passed, r.published) for r in record_outcome(gated, log).collect()}
    assert outcome == {"null_keys": (1, False, False), "row_drift": (rows, True, False), "rows_preserved": (0, True, False), "contract": (1, False, False)}
    assert spark.read.parquet(log).groupBy("run").count().count() == 2


def test_a_refused_refresh_fails_the_command(spark, sf0001, sf001, tmp_path):
    main([sf0001, str(tmp_path / "good")])
    with pytest.raises(SystemExit):
        main([sf001, str(tmp_path / "bad")])  # this feed has victims without a key
    assert not os.path.exists(tmp_path / "bad" / "victims")
    assert spark.read.parquet(str(tmp_path / "bad" / "victim_gates")).where("not published").count() == 4
