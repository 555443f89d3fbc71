"""The daily victim refresh: clean, check, repair and label locations, attach street blocks and
court flags, validate, and publish one lon/lat FeatureCollection per year plus a gzip copy and
the year manifest."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.operators import quality as Q
from blockwatch.operators import reports as R
from blockwatch.operators import streets as S
from blockwatch.operators import victims as V
from blockwatch.operators.stored import stored_table
from blockwatch.session import written
from blockwatch.sinks import geojson as GJ
from blockwatch.sources.files import CONTRACT_ORDER


@dataclass
class VictimInputs:
    victims: DataFrame
    incidents: DataFrame
    city_limits: DataFrame
    boundaries: DataFrame
    centerlines: DataFrame
    network: DataFrame
    court_lookups: DataFrame
    published: DataFrame


@dataclass
class Gate:
    name: str
    observed: int
    passed: bool
    detail: str


@dataclass
class RefreshResult:
    rows: DataFrame
    gates: list[Gate]
    written: dict[str, str] = field(default_factory=dict)

    @property
    def failures(self) -> list[str]:
        return [f"gate_{gate.name}: {gate.detail}" for gate in self.gates if not gate.passed]


def enrich(inputs: VictimInputs, blocks: DataFrame | None = None) -> DataFrame:
    """Every feed row, enriched and trimmed to the published contract (plus cartodb_id)."""
    cleaned = V.cleaned(inputs.victims)
    index = stored_table("boundary_index", [inputs.boundaries, inputs.city_limits],
                         lambda: V.area_index(V.boundary_table(inputs.boundaries, inputs.city_limits)))
    located = V.geo_enrich(cleaned, inputs.incidents, index)
    if blocks is None:
        blocks = stored_table("street_blocks", [inputs.network, inputs.centerlines],
                              lambda: S.street_blocks(inputs.network, inputs.centerlines))
    attached = V.attach_blocks(located, blocks)
    flagged = V.flag_court_cases(attached, inputs.court_lookups)
    return flagged.select(
        "cartodb_id",
        F.col("key").alias("dc_key"),
        F.col("race_code").alias("race"),
        "sex",
        F.col("is_fatal").alias("fatal"),
        "date",
        "age_group",
        "has_court_case",
        F.col("age_value").alias("age"),
        "geometry",
        "street_name",
        "block_number",
        "zip_code", "council_district", "police_district", "neighborhood", "school_name",
        "house_district", "senate_district",
        "segment_id",
    )


def publish_years(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """One lon/lat FeatureCollection per year (year = first four characters of date), features
    newest first by date; null properties are written as null. Rerunning replaces each year
    file whole."""
    by_year = rows.withColumn("year", F.substring("date", 1, 4).try_cast("int")).where(F.col("year").isNotNull())
    props = [c for c in CONTRACT_ORDER if c != "geometry"]
    tie = [F.col("cartodb_id")] if "cartodb_id" in rows.columns else [F.col("dc_key")]
    GJ.write_collections(by_year, path, "year", [F.col("date").desc_nulls_last(), *tie], props,
                         GJ.point_json("geometry"), compression)


def publish(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the year files, their gzip copies and the manifest."""
    paths = {"geojson": f"{out_dir}/geojson", "gzip": f"{out_dir}/geojson_gz", "manifest": f"{out_dir}/years"}
    publish_years(rows, paths["geojson"])
    publish_years(rows, paths["gzip"], "gzip")
    manifest = R.year_manifest(rows.select("date"))
    manifest.coalesce(1).select(F.to_json(F.sort_array(F.collect_list("year"), asc=False)).alias("value")) \
        .write.mode("overwrite").text(paths["manifest"])
    return paths


def judged_gates(inputs: VictimInputs, seen: dict[str, int], checks: bool) -> list[Gate]:
    """Every gate's verdict, from the counts observed while the enriched rows were stored. Without `checks`,
    missing keys and a changed number of rows are not judged.

    The feed is read once more for its key column alone: the enrichment scans it several times, so
    counts observed there would add up.
    """
    feed = inputs.victims.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("dc_key").isNull()).alias("null_keys")).first()
    gates = []
    if checks:
        published = inputs.published.count()
        gates = [
            Gate("null_keys", feed["null_keys"], not feed["null_keys"], f"{feed['null_keys']} feed rows have no key"),
            Gate("row_drift", feed["rows"] - published, Q.drift_accepted(feed["rows"], published),
                 f"{feed['rows']} feed rows against {published} published"),
        ]
    broken = {rule: seen[rule] for rule in Q.contract_rules() if seen[rule]}
    return gates + [
        Gate("rows_preserved", seen["rows"] - feed["rows"], seen["rows"] == feed["rows"], f"{feed['rows']} feed rows became {seen['rows']}"),
        Gate("contract", seen["broken_rows"], not broken, str(broken)),
    ]


def daily_victims_update(inputs: VictimInputs, out_dir: str | None, checks: bool = True) -> RefreshResult:
    """Run the refresh. The pass that stores the enriched rows also measures them; a failing gate then
    stops publication (no file is written to `out_dir`), but the returned rows are the same."""
    measured, seen = Q.observed(enrich(inputs))
    rows = written(measured, "enriched_victims")
    result = RefreshResult(rows=rows.drop("cartodb_id"), gates=judged_gates(inputs, seen.get, checks))
    if not result.failures and out_dir:
        result.written = publish(rows, out_dir)
    return result


def record_outcome(result: RefreshResult, log_dir: str) -> DataFrame:
    """Store what each gate of a refresh found, and return it: gate, observed, passed and whether the
    refresh was published. Every run has a folder of its own under `log_dir`, named by its time; reading
    `log_dir` gives all runs."""
    spark = result.rows.sparkSession
    rows = [(gate.name, gate.observed, gate.passed, not result.failures) for gate in result.gates]
    path = f"{log_dir}/run={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    schema = "gate string, observed bigint, passed boolean, published boolean"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.schema(schema).parquet(path)
