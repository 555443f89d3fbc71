"""Runnable jobs: one function per published query, each taking (spark, data_dir).

`data_dir` is a folder holding the input tables as `<name>.parquet`. Each job reads only the
tables it needs, with declared schemas, and returns a DataFrame; jobs that publish files write
them under the shared folder named by `spark.checkpoint.dir` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.functions import geometry as G
from blockwatch.operators import courts as CO
from blockwatch.operators import ledger as L
from blockwatch.operators import pages as P
from blockwatch.operators import quality as Q
from blockwatch.operators import reports as R
from blockwatch.operators import spatial as SP
from blockwatch.operators import streets as S
from blockwatch.operators import victims as V
from blockwatch.operators.stored import stored_table
from blockwatch.session import reuse
from blockwatch.sources.tables import Tables

LABEL_COLUMNS = C.AREA_LAYERS


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _victims(t: Tables) -> DataFrame:
    return V.cleaned(t.shooting_victims)


def _blocks(t: Tables) -> DataFrame:
    """The street-block table, written once per street-table content and reused."""
    inputs = [t.street_network, t.street_centerlines]
    return stored_table("street_blocks", inputs, lambda: S.street_blocks(*inputs))


def _city_index(t: Tables) -> DataFrame:
    """The boundary index restricted to the city limits."""
    return _only_layers(_full_index(t), ["city_limits"])


def _area_index(t: Tables, layers: list[str] | None = None) -> DataFrame:
    """The boundary index restricted to the area layers (or the given ones)."""
    return _only_layers(_full_index(t), layers or LABEL_COLUMNS)


def _only_layers(index: DataFrame, layers: list[str]) -> DataFrame:
    kept = F.filter("candidates", lambda c: c["layer"].isin(*layers))
    return index.withColumn("candidates", kept).where(F.size("candidates") > 0)


# ---------------------------------------------------------------- cleaning

def canonical_key(spark, data_dir):
    return _t(spark, data_dir).shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("dc_key"))


def event_timestamp(spark, data_dir):
    v = _victims(_t(spark, data_dir))
    return v.select("cartodb_id", "event_time", F.col("event_year").alias("year"), "date")


def recode_category(spark, data_dir):
    return _t(spark, data_dir).shooting_victims.select("cartodb_id", C.race_category("race", "latino").alias("race"))


def age_band(spark, data_dir):
    v = _t(spark, data_dir).shooting_victims.withColumn("age_value", C.age_number("age"))
    return v.select("cartodb_id", F.col("age_value").alias("age"), C.age_group("age_value").alias("age_group"))


def boolean_flag(spark, data_dir):
    return _t(spark, data_dir).shooting_victims.select("cartodb_id", C.fatal_flag("fatal").alias("fatal"))


def contract_projection(spark, data_dir):
    return _t(spark, data_dir).published_victims.select(*V.CONTRACT_FIELDS)


def numeric_label(spark, data_dir):
    b = _t(spark, data_dir).area_boundaries
    return b.select("feature_id", "layer", C.normalised_label("layer", "label").alias("label"))


def hundred_block(spark, data_dir):
    return _t(spark, data_dir).street_centerlines.select("seg_id", C.hundred_block("l_f_add").alias("block_number"))


def reproject(spark, data_dir):
    p = G.project_point("geometry")
    return _t(spark, data_dir).shooting_victims.select("cartodb_id", p["x"].alias("x"), p["y"].alias("y"))


# ---------------------------------------------------------------- streets

def street_directory(spark, data_dir):
    t = _t(spark, data_dir)
    return S.street_directory(t.street_network, t.street_centerlines)


def block_rollup(spark, data_dir):
    t = _t(spark, data_dir)
    return S.block_rollup(S.street_directory(t.street_network, t.street_centerlines))


def longest_chain(spark, data_dir):
    t = _t(spark, data_dir)
    return S.longest_chain(S.street_directory(t.street_network, t.street_centerlines))


def block_ids(spark, data_dir):
    t = _t(spark, data_dir)
    rollup = S.block_rollup(S.street_directory(t.street_network, t.street_centerlines))
    return S.block_ids(rollup.select(*S.BLOCK_KEYS))


def street_blocks(spark, data_dir):
    return _blocks(_t(spark, data_dir))


# ---------------------------------------------------------------- locations and areas

def geofence(spark, data_dir):
    t = _t(spark, data_dir)
    return V.geofence(t.shooting_victims.select("cartodb_id", "geometry"), _city_index(t))


def _needing_repair(t: Tables) -> DataFrame:
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"), "geometry")
    return V.geofence(v, _city_index(t)).where(F.col("geometry").isNull())


def repair_candidates(spark, data_dir):
    t = _t(spark, data_dir)
    return V.repair_candidates(_needing_repair(t), t.crime_incidents)


def backfill_location(spark, data_dir):
    t = _t(spark, data_dir)
    filled = V.backfill(_needing_repair(t), t.crime_incidents)
    return filled.select("cartodb_id", "geometry", F.col("geometry").isNotNull().alias("repaired"))


def dedupe_first(spark, data_dir):
    return V.first_incident(_t(spark, data_dir).crime_incidents)


def union_branches(spark, data_dir):
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"), "geometry")
    return V.repaired_branches(v, t.crime_incidents, _city_index(t)).select("cartodb_id", "geometry", "branch")


def location_audit(spark, data_dir):
    t = _t(spark, data_dir)
    needing = _needing_repair(t)
    cands = V.repair_candidates(needing, t.crime_incidents)
    located_keys = cands.where(F.col("geometry").isNotNull()).select(F.col("dc_key").alias("key")).distinct()
    repairable = needing.join(located_keys, "key", "left_semi")
    counts = (
        needing.select(F.lit(1).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c"))
        .unionByName(cands.select(F.lit(0).alias("a"), F.lit(1).alias("b"), F.lit(0).alias("c")))
        .unionByName(repairable.select(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(1).alias("c")))
    )
    return counts.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("outside_or_missing"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("incident_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("repairable"),
    )


def point_in_polygon(spark, data_dir):
    t = _t(spark, data_dir)
    labelled = V.label_areas(t.shooting_victims.select("cartodb_id", "geometry"), _area_index(t))
    return labelled.select("cartodb_id", *LABEL_COLUMNS)


def invalidate_location(spark, data_dir):
    t = _t(spark, data_dir)
    labelled = V.label_areas(t.shooting_victims.select("cartodb_id", "geometry"),
                             _area_index(t, ["neighborhood"]), layers=["neighborhood"])
    return labelled.select("cartodb_id", F.when(F.col("neighborhood").isNotNull(), F.col("geometry")).alias("geometry"))


def _full_index(t: Tables) -> DataFrame:
    """One polygon index over the city limits and the seven area layers, written once per
    boundary content and reused."""
    inputs = [t.area_boundaries, t.city_limits]
    return stored_table("boundary_index", inputs,
                        lambda: V.area_index(V.boundary_table(*inputs)))


def _enriched(t: Tables, base: DataFrame | None = None) -> DataFrame:
    v = base if base is not None else _victims(t)
    return V.geo_enrich(v, t.crime_incidents, _full_index(t))


def geo_enrich(spark, data_dir):
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"), "geometry")
    return _enriched(t, v).select("cartodb_id", "geometry", *LABEL_COLUMNS)


def gate_rows_preserved(spark, data_dir):
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"), "geometry")
    return Q.rows_preserved(t.shooting_victims, _enriched(t, v))


def area_year_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return R.area_year_counts(_enriched(t))


def area_rates(spark, data_dir):
    """Victims per resident by area and year, for fair comparison between areas."""
    t = _t(spark, data_dir)
    return R.area_rates(R.area_year_counts(_enriched(t)), t.area_populations)


def archive_changes(spark, data_dir):
    """Incidents that gained or lost victims or deaths since the last publication."""
    t = _t(spark, data_dir)
    return R.archive_changes(t.shooting_victims, t.published_victims)


def approx_distinct_incidents_by_area(spark, data_dir):
    t = _t(spark, data_dir)
    return R.approx_distinct_incidents(_enriched(t))


# ---------------------------------------------------------------- street matching

def _nearest(t: Tables) -> tuple[DataFrame, DataFrame]:
    blocks = _blocks(t)
    return V.nearest_blocks(t.shooting_victims.select("cartodb_id", "geometry"), blocks), blocks


def nearest_block(spark, data_dir):
    near, _ = _nearest(_t(spark, data_dir))
    return near.select("cartodb_id", F.col("line_id").alias("segment_id"), "distance")


def within_distance(spark, data_dir):
    t = _t(spark, data_dir)
    pairs = V.within_radius_pairs(t.shooting_victims.select("cartodb_id", "geometry"), _blocks(t))
    return pairs.select("cartodb_id", F.col("line_id").alias("segment_id"), "distance")


def nearest_in_radius(spark, data_dir):
    t = _t(spark, data_dir)
    pairs = V.within_radius_pairs(t.shooting_victims.select("cartodb_id", "geometry"), _blocks(t))
    best = SP.closest(pairs.select("x", "y", "line_id", "distance").distinct())
    located = V.point_locations(t.shooting_victims.select("cartodb_id", "geometry"))
    return located.join(best, ["x", "y"]).select("cartodb_id", F.col("line_id").alias("segment_id"), "distance")


def unmatched_points(spark, data_dir):
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", "geometry")
    pairs = V.within_radius_pairs(v, _blocks(t))
    located = V.point_locations(v)
    return located.join(pairs.select("cartodb_id").distinct(), "cartodb_id", "left_anti").select("cartodb_id")


def drop_long_blocks(spark, data_dir):
    near, blocks = _nearest(_t(spark, data_dir))
    info = blocks.select(F.col("segment_id").alias("line_id"), "segment_id", "street_name", "block_number", "length")
    return near.join(info, "line_id").where(F.col("length") < V.LONG_BLOCK_FEET) \
        .select("cartodb_id", "segment_id", "street_name", "block_number", "length")


def _attached(t: Tables, base: DataFrame | None = None) -> DataFrame:
    v = base if base is not None else _victims(t)
    return V.attach_blocks(v, _blocks(t))


def attach_block(spark, data_dir):
    t = _t(spark, data_dir)
    out = _attached(t, t.shooting_victims.select("cartodb_id", "geometry"))
    return out.select("cartodb_id", "segment_id", "street_name", "block_number")


def block_hot_spots(spark, data_dir):
    return R.block_hot_spots(_attached(_t(spark, data_dir)))


def block_trend(spark, data_dir):
    """Year-over-year change in victims per street block, to show where shootings rise or fall."""
    return R.block_trend(_attached(_t(spark, data_dir)))


def shooting_outbreaks(spark, data_dir, feet: float = 400.0, hours: int = 336):
    """Chains of shootings in which each follows another closely in both place and time."""
    from blockwatch.operators.outbreaks import outbreaks
    p = G.project_point("geometry")
    located = _enriched(_t(spark, data_dir)).select("cartodb_id", "key", "is_fatal", "event_time", p["x"].alias("x"), p["y"].alias("y"))
    return outbreaks(located, feet, hours)


def hot_spot_clusters(spark, data_dir, feet: float = 1320.0):
    """Street blocks whose surroundings see more shootings than chance explains."""
    from blockwatch.operators.clusters import block_centres, hot_spot_clusters as clusters
    t = _t(spark, data_dir)
    incidents = _attached(t, _enriched(t)).where("segment_id is not null").groupBy("segment_id").agg(F.countDistinct("key").alias("incidents"))
    blocks = _blocks(t).where(F.col("length") < V.LONG_BLOCK_FEET).select(F.col("segment_id").cast("string").alias("segment_id"), *S.BLOCK_KEYS)
    centres = block_centres(S.street_directory(t.street_network, t.street_centerlines))
    counted = blocks.join(centres, S.BLOCK_KEYS, "left").join(incidents, "segment_id", "left").fillna(0, ["incidents"])
    return clusters(counted, feet).select("segment_id", *S.BLOCK_KEYS, "incidents", "near_incidents", "expected", "hot")


def locate_by_address(spark, data_dir):
    """Victims that location repair leaves without a point, placed on the street block of their address."""
    from blockwatch.operators.locations import locate_by_address as locate
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"), "location", "geometry")
    return locate(_enriched(t, v).where("geometry is null"), _blocks(t))


def repair_accuracy(spark, data_dir):
    """How far location repair would misplace victims, tried on those whose point is known."""
    from blockwatch.operators.locations import repair_accuracy as accuracy
    t = _t(spark, data_dir)
    v = _victims(t).select("cartodb_id", "key", F.col("event_year").alias("year"), "geometry")
    return accuracy(V.geofence(v, _city_index(t)), t.crime_incidents)


def repeat_locations(spark, data_dir, min_years: int = 2):
    """Victim locations (after the geofence and repair) that recur across years: long-running hot
    spots at a single point."""
    return R.repeat_locations(_enriched(_t(spark, data_dir)), min_years)


def hot_blocks_by_year(spark, data_dir, k: int = 10):
    return R.hot_blocks_by_year(_attached(_t(spark, data_dir)), k)


def approx_top_blocks(spark, data_dir, k: int = 20):
    return R.top_blocks(_attached(_t(spark, data_dir)), k)


# ---------------------------------------------------------------- courts

def court_case_flag(spark, data_dir):
    t = _t(spark, data_dir)
    v = t.shooting_victims.select("cartodb_id", C.canonical_key("dc_key").alias("key"))
    return V.flag_court_cases(v, t.court_lookups).select("cartodb_id", "has_court_case")


def court_case_share(spark, data_dir):
    t = _t(spark, data_dir)
    return R.court_case_share(V.flag_court_cases(_victims(t), t.court_lookups))


def court_case_delay(spark, data_dir):
    """How soon shootings lead to a court case, by year of the incident."""
    t = _t(spark, data_dir)
    return CO.case_delays(_victims(t), t.court_lookups)


def combine_shards(spark, data_dir):
    return CO.combine_shards(_t(spark, data_dir).court_lookups)


def sample_keys(spark, data_dir, n: int = 100, seed: int = 0):
    return CO.sample_keys(_t(spark, data_dir).published_victims, n, seed)


def key_worklist(spark, data_dir, n: int = 4):
    return CO.key_worklist(CO.distinct_keys(_t(spark, data_dir).published_victims), n)


# ---------------------------------------------------------------- reports

def newest_first(spark, data_dir):
    from blockwatch.operators.ordering import global_position
    v = _victims(_t(spark, data_dir)).select("cartodb_id", "event_time")
    return global_position(v, F.col("event_time").desc_nulls_last(), F.col("cartodb_id"))


def year_manifest(spark, data_dir):
    return R.year_manifest(_t(spark, data_dir).published_victims)


def demographic_counts(spark, data_dir):
    return R.demographic_counts(_victims(_t(spark, data_dir)))


def cumulative_daily_table(spark, data_dir):
    return R.cumulative(R.daily_counts(_victims(_t(spark, data_dir))))


def ytd_victims_comparison(spark, data_dir, as_of: dt.date | None = None):
    return R.ytd_comparison(_victims(_t(spark, data_dir)), as_of or dt.date.today())


def approx_age_quantiles(spark, data_dir):
    return R.age_quantiles(_victims(_t(spark, data_dir)))


# ---------------------------------------------------------------- pages and ledger

def page_table_cells(spark, data_dir):
    return P.page_table_cells(_t(spark, data_dir).stat_pages)


def page_years(spark, data_dir):
    return P.page_years(_t(spark, data_dir).stat_pages)


def page_as_of(spark, data_dir):
    return P.page_as_of(_t(spark, data_dir).stat_pages)


def page_annual_totals(spark, data_dir):
    return P.page_annual_totals(_t(spark, data_dir).stat_pages)


def page_ytd_totals(spark, data_dir):
    return P.page_ytd_totals(_t(spark, data_dir).stat_pages)


def annual_ytd_totals(spark, data_dir):
    return P.year_totals(_t(spark, data_dir).stat_pages).select("page_id", "year", "annual", "ytd")


def gate_aligned_lengths(spark, data_dir):
    return P.aligned_lengths(_t(spark, data_dir).stat_pages)


def gate_year_rollover(spark, data_dir):
    return L.year_rollover(_t(spark, data_dir).stat_pages)


def gate_monotonic_total(spark, data_dir, force: bool = False):
    t = _t(spark, data_dir)
    return L.monotonic_gate(L.parse_ledger(t.homicide_ledger), L.page_rows(t.stat_pages), force)


def ledger_upsert(spark, data_dir):
    t = _t(spark, data_dir)
    return L.ledger_upsert(L.parse_ledger(t.homicide_ledger), L.page_rows(t.stat_pages))


def previous_total(spark, data_dir):
    return L.previous_total(L.parse_ledger(_t(spark, data_dir).homicide_ledger))


def latest_per_series(spark, data_dir):
    t = _t(spark, data_dir)
    return L.latest_per_series(L.parse_ledger(t.homicide_ledger), t.stat_pages)


def homicide_year_end_forecast(spark, data_dir):
    return L.year_end_forecast(_t(spark, data_dir).stat_pages)


# ---------------------------------------------------------------- victim gates

def gate_null_keys(spark, data_dir):
    return Q.null_keys(_t(spark, data_dir).shooting_victims)


def gate_row_drift(spark, data_dir):
    t = _t(spark, data_dir)
    return Q.row_drift(t.shooting_victims, t.published_victims)


def gate_contract(spark, data_dir):
    v = _victims(_t(spark, data_dir))
    rows = v.select("dc_key", "sex", "geometry", "date", F.col("race_code").alias("race"), "age_group")
    return Q.contract(rows)


# ---------------------------------------------------------------- scans

def scan_feed(spark, data_dir, table: str = "crime_incidents", fields: list[str] | None = None,
              predicate=None):
    """Declared-schema read of a feed: the requested fields, then geometry (always kept)."""
    from blockwatch.sources.feed import scan_feed as scan
    return scan(spark, f"{data_dir.rstrip('/')}/{table}.parquet", table, fields or ["dc_key"], predicate)


def scan_boundaries(spark, data_dir):
    t = _t(spark, data_dir)
    return V.boundary_table(t.area_boundaries, t.city_limits).select("layer", "feature_id", "label", "geometry")


def scan_street_segments(spark, data_dir):
    """Prepare both street tables for later steps, as files of their own; returns the centerlines."""
    from blockwatch.session import written
    from blockwatch.sources.feed import street_segments
    centerlines, network = street_segments(_t(spark, data_dir))
    written(network, "street_network")
    return written(centerlines, "street_centerlines")


# ---------------------------------------------------------------- sinks (written, then read back)

def sink_yearly_geojson(spark, data_dir, out_dir: str | None = None, compression: str | None = None):
    from blockwatch.plans.victims import publish_years
    from blockwatch.session import fresh_path
    from blockwatch.sources.files import read_yearly_archive
    out = out_dir or fresh_path(spark, "yearly_geojson")
    publish_years(_t(spark, data_dir).published_victims, out, compression)
    return read_yearly_archive(spark, out)


def sink_gzip_json(spark, data_dir, out_dir: str | None = None):
    return sink_yearly_geojson(spark, data_dir, out_dir, compression="gzip")


def sink_layers(spark, data_dir, out_dir: str | None = None):
    from pyspark.sql import types as T

    from blockwatch.plans.layers import boundary_layers, write_boundary_layers
    from blockwatch.session import fresh_path
    from blockwatch.sinks.geojson import parse_polygon
    from blockwatch.sources.features import read_features
    out = out_dir or fresh_path(spark, "layers")
    write_boundary_layers(boundary_layers(_t(spark, data_dir).area_boundaries), out)
    props = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    back = read_features(spark, out, props)
    return back.select("layer", F.col("id").alias("feature_id"), "name",
                       parse_polygon("geometry_type", "coordinates").alias("geometry"))


def sink_year_totals(spark, data_dir, out_dir: str | None = None):
    from blockwatch.session import fresh_path
    from blockwatch.sinks.files import read_year_totals, write_year_totals
    out = out_dir or fresh_path(spark, "year_totals")
    pages = _t(spark, data_dir).stat_pages
    latest = L.latest_pages(pages)
    write_year_totals(P.year_totals(latest).select("series", "year", "annual", "ytd"), out)
    return read_year_totals(spark, out)


def sink_ledger_csv(spark, data_dir, out_dir: str | None = None):
    from blockwatch.session import fresh_path
    from blockwatch.sinks.files import write_ledger_csv
    from blockwatch.sources.files import read_ledger_csv
    out = out_dir or fresh_path(spark, "ledger_csv")
    write_ledger_csv(L.parse_ledger(_t(spark, data_dir).homicide_ledger), out)
    return read_ledger_csv(spark, out)


def sink_court_json(spark, data_dir, out_dir: str | None = None, sharded: bool = True, dry_run: bool = False):
    from blockwatch.plans.courts import write_court_json
    from blockwatch.session import fresh_path
    from blockwatch.sources.files import read_case_arrays
    out = out_dir or fresh_path(spark, "court_json")
    if not write_court_json(_t(spark, data_dir).court_lookups, out, sharded, dry_run):
        return spark.createDataFrame([], read_case_arrays_schema())
    back = read_case_arrays(spark, out)
    return back if sharded else back.withColumn("shard", F.lit(None).cast("int"))


def read_case_arrays_schema():
    from pyspark.sql import types as T

    from blockwatch.sources.tables import CASE
    return T.StructType([T.StructField("shard", T.IntegerType())] + list(CASE.fields))


# ---------------------------------------------------------------- pipelines

def _victim_inputs(t: Tables):
    from blockwatch.plans.victims import VictimInputs
    return VictimInputs(t.shooting_victims, t.crime_incidents, t.city_limits, t.area_boundaries,
                        t.street_centerlines, t.street_network, t.court_lookups, t.published_victims)


def daily_victims_update(spark, data_dir, out_dir: str | None = None, checks: bool = True):
    from blockwatch.plans.victims import daily_victims_update as run
    from blockwatch.session import fresh_path
    result = run(_victim_inputs(_t(spark, data_dir)), out_dir or fresh_path(spark, "victims"), checks)
    return result.rows


def victims_refresh_status(spark, data_dir, out_dir: str | None = None, log_dir: str | None = None):
    """Run the victim refresh and return what each gate found, and whether it published. The outcome is
    also kept in `log_dir`, which by default holds those of all runs on this cluster."""
    from blockwatch.plans.victims import daily_victims_update as run, record_outcome
    from blockwatch.session import fresh_path, shared_dir
    result = run(_victim_inputs(_t(spark, data_dir)), out_dir or fresh_path(spark, "victims"))
    return record_outcome(result, log_dir or f"{shared_dir(spark)}/blockwatch-tables/victim_gates")


def daily_homicide_update(spark, data_dir, out_dir: str | None = None, force: bool = False):
    from blockwatch.plans.homicides import daily_homicide_update as run
    from blockwatch.session import fresh_path
    t = _t(spark, data_dir)
    return run(t.stat_pages, t.homicide_ledger, out_dir or fresh_path(spark, "homicides"), force).ledger


def homicide_monthly_counts(spark, data_dir, out_dir: str | None = None):
    """Homicides per series and month, from the ledger that the homicide refresh publishes. The next
    refresh into the same folder builds on that ledger."""
    from blockwatch.operators.versions import current_version
    from blockwatch.session import fresh_path
    from blockwatch.sources.files import read_ledger_csv
    out = out_dir or fresh_path(spark, "homicides")
    daily_homicide_update(spark, data_dir, out)
    return L.monthly_counts(read_ledger_csv(spark, current_version(spark, f"{out}/ledger")))


def homicide_revisions(spark, data_dir):
    """Recorded homicide totals against what later accepted pages say about the same day; nothing is written."""
    from blockwatch.plans.homicides import daily_homicide_update as run
    t = _t(spark, data_dir)
    result = run(t.stat_pages, t.homicide_ledger, None)
    return L.revisions(result.ledger, t.stat_pages.join(result.accepted, ["series", "page_id"], "left_semi"))


def rejected_pages(spark, data_dir, force: bool = False):
    """The statistics pages the homicide refresh turns down, with the gate that stopped each,
    decided exactly as the refresh decides them (in fetch order per series); nothing is written."""
    from blockwatch.plans.homicides import daily_homicide_update as run
    t = _t(spark, data_dir)
    return run(t.stat_pages, t.homicide_ledger, None, force).rejected


def daily_update(spark, data_dir):
    from blockwatch.plans.daily import daily_update as run
    return run(spark, data_dir)


def export_map_layers(spark, data_dir, out_dir: str | None = None):
    from blockwatch.plans.layers import block_layer, boundary_layers, write_block_layer, write_boundary_layers
    from blockwatch.session import fresh_path
    t = _t(spark, data_dir)
    out = out_dir or fresh_path(spark, "map_layers")
    layer = reuse(block_layer(_blocks(t)))
    write_block_layer(layer, f"{out}/blocks")
    write_boundary_layers(boundary_layers(t.area_boundaries), f"{out}/boundaries")
    return layer


def court_worklist(spark, data_dir, nprocs: int = 10, n: int | None = None, out_dir: str | None = None):
    from blockwatch.plans.courts import court_worklist as run
    from blockwatch.session import fresh_path
    return run(_t(spark, data_dir).published_victims, nprocs, n, 0, out_dir or fresh_path(spark, "court_worklist"))


def weekly_court_update(spark, data_dir, nprocs: int = 10, out_dir: str | None = None):
    """Write work lists, publish the current case table, and show what is answered for each incident."""
    from blockwatch.plans.courts import weekly_court_update as run
    from blockwatch.session import fresh_path
    t = _t(spark, data_dir)
    return run(t.published_victims, t.court_lookups, out_dir or fresh_path(spark, "courts"), nprocs)


def court_shards_finalize(spark, data_dir, out_dir: str | None = None, dry_run: bool = False):
    from blockwatch.plans.courts import court_shards_finalize as run
    from blockwatch.session import fresh_path
    return run(_t(spark, data_dir).court_lookups, out_dir or fresh_path(spark, "court_cases"), dry_run)


def cumulative_daily(spark, data_dir, out_dir: str | None = None):
    """The daily cumulative series, stored by year for the dashboard and read back. On a kept
    `out_dir`, a run writes only the years that changed."""
    from blockwatch.operators.versions import publish_changed_parts, read_parts
    from blockwatch.session import fresh_path
    out = out_dir or fresh_path(spark, "cumulative_daily")
    publish_changed_parts(cumulative_daily_table(spark, data_dir), out, "year", R.CUMULATIVE_SCHEMA)
    return read_parts(spark, out, R.CUMULATIVE_SCHEMA)


# ---------------------------------------------------------------- streams

def _stream_paths(spark, name: str) -> tuple[str, str]:
    from blockwatch.session import fresh_path
    base = fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def court_lookups_stream(spark, data_dir):
    from blockwatch.streaming import streams as ST
    out, ck = _stream_paths(spark, "court_lookups_stream")
    return ST.court_lookups_stream(spark, data_dir, out, ck)


def incidents_stream_first_point(spark, data_dir):
    from blockwatch.streaming import streams as ST
    out, ck = _stream_paths(spark, "incidents_first_point")
    return ST.incidents_stream_first_point(spark, data_dir, out, ck)


def victims_stream_daily_counts(spark, data_dir):
    from blockwatch.streaming import streams as ST
    out, ck = _stream_paths(spark, "victims_daily_counts")
    return ST.victims_stream_daily_counts(spark, data_dir, out, ck)


def ledger_stream_upsert(spark, data_dir):
    from blockwatch.streaming import streams as ST
    out, ck = _stream_paths(spark, "ledger_stream")
    t = _t(spark, data_dir)
    return ST.ledger_stream_upsert(spark, data_dir, t.homicide_ledger, out, ck)


def victims_stream_enrich(spark, data_dir):
    from blockwatch.plans.victims import enrich
    from blockwatch.streaming import streams as ST
    t = _t(spark, data_dir)
    inputs = _victim_inputs(t)
    blocks = _blocks(t)

    def enrich_batch(batch: DataFrame) -> DataFrame:
        inputs.victims = batch
        return enrich(inputs, blocks)

    out, ck = _stream_paths(spark, "victims_enrich")
    return ST.victims_stream_enrich(spark, data_dir, out, ck, enrich_batch)


# ---------------------------------------------------------------- reference SQL
# Independent statements of what several jobs return, in DuckDB SQL over the input tables
# registered as views under their names. Tests compare each job with its statement.

_CLEAN_VICTIMS = """
WITH v AS (
  SELECT *,
    CAST(CAST(trunc(TRY_CAST(trim(dc_key) AS DECIMAL(38, 9))) AS DECIMAL(38, 0)) AS VARCHAR) AS key,
    TRY_STRPTIME(substr(date_, 1, 10) || ' ' || coalesce(nullif("time", '<Null>'), '00:00:00'),
                 '%Y-%m-%d %H:%M:%S') AS event_time,
    CASE WHEN latino = 1 THEN 'H' WHEN race IN ('H', 'W', 'B', 'A') THEN race ELSE 'Other/Unknown' END AS race_code,
    CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS age_value
  FROM shooting_victims
), c AS (
  SELECT *, CAST(year(event_time) AS INTEGER) AS event_year,
    CASE WHEN age_value IS NULL THEN 'Unknown' WHEN age_value <= 17 THEN 'Younger than 18'
         WHEN age_value <= 30 THEN '18 to 30' WHEN age_value <= 45 THEN '31 to 45'
         ELSE 'Older than 45' END AS age_group
  FROM v
)
"""

CANONICAL_KEY_SQL = _CLEAN_VICTIMS + "SELECT cartodb_id, key AS dc_key FROM c"

EVENT_TIMESTAMP_SQL = _CLEAN_VICTIMS + """
SELECT cartodb_id, event_time, event_year AS year, strftime(event_time, '%Y/%m/%d %H:%M:%S') AS date FROM c
"""

RECODE_CATEGORY_SQL = _CLEAN_VICTIMS + "SELECT cartodb_id, race_code AS race FROM c"

AGE_BAND_SQL = _CLEAN_VICTIMS + "SELECT cartodb_id, age_value AS age, age_group FROM c"

BOOLEAN_FLAG_SQL = "SELECT cartodb_id, coalesce(fatal = 1, false) AS fatal FROM shooting_victims"

HUNDRED_BLOCK_SQL = """
SELECT seg_id, CAST(floor(l_f_add / 100.0) * 100 AS BIGINT) AS block_number FROM street_centerlines
"""

NUMERIC_LABEL_SQL = """
SELECT feature_id, layer,
  CASE WHEN layer IN ('zip_code', 'police_district', 'council_district', 'house_district', 'senate_district')
       THEN CAST(CAST(trunc(TRY_CAST(trim(label) AS DECIMAL(38, 9))) AS DECIMAL(38, 0)) AS VARCHAR)
       ELSE label END AS label
FROM area_boundaries
"""

CONTRACT_PROJECTION_SQL = """
SELECT dc_key, race, sex, fatal, date, age_group, has_court_case, age, geometry, street_name, block_number,
  zip_code, council_district, police_district, neighborhood, school_name, house_district, senate_district,
  segment_id
FROM published_victims
"""

YEAR_MANIFEST_SQL = """
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year FROM published_victims
      WHERE date IS NOT NULL) WHERE year IS NOT NULL
"""

DEMOGRAPHIC_COUNTS_SQL = _CLEAN_VICTIMS + """
SELECT event_year AS year, race_code AS race, sex, age_group, count(*) AS victims,
  count(*) FILTER (WHERE fatal = 1) AS fatal
FROM c GROUP BY ALL
"""

CUMULATIVE_DAILY_SQL = _CLEAN_VICTIMS + """
SELECT day, CAST(year(day) AS INTEGER) AS year, victims,
  CAST(sum(victims) OVER (PARTITION BY year(day) ORDER BY day) AS BIGINT) AS cumulative
FROM (SELECT CAST(event_time AS DATE) AS day, count(*) AS victims FROM c WHERE event_time IS NOT NULL GROUP BY 1)
"""

_CASE_KEYS = """
case_keys AS (
  SELECT DISTINCT '20' || u.c.dc_number AS case_key
  FROM (SELECT unnest(cases) AS c FROM court_lookups) u WHERE u.c.dc_number IS NOT NULL
)
"""

COURT_CASE_FLAG_SQL = _CLEAN_VICTIMS + ", " + _CASE_KEYS + """
SELECT cartodb_id, key IN (SELECT case_key FROM case_keys) IS TRUE AS has_court_case FROM c
"""

COURT_CASE_SHARE_SQL = _CLEAN_VICTIMS + ", " + _CASE_KEYS + """
SELECT event_year AS year, count(*) AS victims,
  count(*) FILTER (WHERE key IN (SELECT case_key FROM case_keys)) AS with_case,
  count(*) FILTER (WHERE key IN (SELECT case_key FROM case_keys)) / count(*) AS share
FROM c WHERE event_year IS NOT NULL GROUP BY 1
"""

COMBINE_SHARDS_SQL = """
SELECT lookup_id, CAST(i - 1 AS INTEGER) AS case_no, shard, dc_key,
  cases[i].docket_number AS docket_number, cases[i].dc_number AS dc_number, cases[i].otn AS otn,
  cases[i].filing_date AS filing_date, cases[i].status AS status, cases[i].court_office AS court_office
FROM court_lookups, LATERAL (SELECT unnest(range(1, len(cases) + 1)) AS i)
"""

DEDUPE_FIRST_SQL = """
SELECT dc_key, min(cartodb_id) AS cartodb_id, (array_agg(geometry ORDER BY cartodb_id))[1] AS geometry FROM (
  SELECT CAST(CAST(trunc(TRY_CAST(trim(dc_key) AS DECIMAL(38, 9))) AS DECIMAL(38, 0)) AS VARCHAR) AS dc_key,
         cartodb_id, geometry FROM crime_incidents)
WHERE dc_key IS NOT NULL GROUP BY 1
"""

GATE_NULL_KEYS_SQL = """
SELECT count(*) FILTER (WHERE dc_key IS NULL) AS null_keys, count(*) FILTER (WHERE dc_key IS NULL) = 0 AS passed
FROM shooting_victims
"""

GATE_ROW_DRIFT_SQL = """
SELECT n AS new_rows, o AS old_rows, (o = 0) OR (n - o <= 100 AND o - n <= 10) AS passed
FROM (SELECT (SELECT count(*) FROM shooting_victims) AS n, (SELECT count(*) FROM published_victims) AS o)
"""

GATE_CONTRACT_SQL = _CLEAN_VICTIMS + """
, d AS (SELECT *, strftime(event_time, '%Y/%m/%d %H:%M:%S') AS pub_date FROM c)
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'null_key' AS rule, count(*) FILTER (WHERE dc_key IS NULL) AS violations FROM d
  UNION ALL SELECT 'key_ends_dot0', count(*) FILTER (WHERE dc_key LIKE '%.0') FROM d
  UNION ALL SELECT 'bad_sex', count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('M', 'F')) FROM d
  UNION ALL SELECT 'null_date', count(*) FILTER (WHERE pub_date IS NULL) FROM d
  UNION ALL SELECT 'bad_race', count(*) FILTER (WHERE race_code NOT IN ('B', 'H', 'W', 'A', 'Other/Unknown')) FROM d
  UNION ALL SELECT 'bad_age_group', count(*) FILTER (WHERE age_group NOT IN
    ('Younger than 18', '18 to 30', '31 to 45', 'Older than 45', 'Unknown')) FROM d
  UNION ALL SELECT 'bad_geometry', count(*) FILTER (WHERE geometry IS NOT NULL AND (
    geometry.x IS NULL OR geometry.y IS NULL OR isnan(geometry.x) OR isnan(geometry.y)
    OR isinf(geometry.x) OR isinf(geometry.y))) FROM d
)
"""

_DIRECTORY = """
directory AS (
  SELECT n.seg_id, c.stname AS street_name, CAST(floor(c.l_f_add / 100.0) * 100 AS BIGINT) AS block_number,
         n.length, n.geometry
  FROM street_network n LEFT JOIN street_centerlines c ON n.seg_id = c.seg_id
)
"""

STREET_DIRECTORY_SQL = "WITH " + _DIRECTORY + "SELECT * FROM directory"

BLOCK_ROLLUP_SQL = "WITH " + _DIRECTORY + """
SELECT street_name, block_number, sum(length) AS length, count(*) AS segments FROM directory
WHERE street_name IS NOT NULL AND block_number IS NOT NULL GROUP BY 1, 2
"""

BLOCK_IDS_SQL = "WITH " + _DIRECTORY + """
SELECT street_name, block_number,
  CAST(row_number() OVER (ORDER BY street_name COLLATE "binary", block_number) - 1 AS BIGINT) AS segment_id
FROM (SELECT DISTINCT street_name, block_number FROM directory
      WHERE street_name IS NOT NULL AND block_number IS NOT NULL)
"""

PREVIOUS_TOTAL_SQL = """
SELECT series, date, total, lag(date) OVER w AS prev_date, lag(total) OVER w AS prev_total,
  coalesce(year(lag(date) OVER w) = year(date), false) AS same_year
FROM (SELECT series, TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') AS date, total FROM homicide_ledger)
WINDOW w AS (PARTITION BY series ORDER BY date)
"""


def _projection_sql(lon: str, lat: str) -> tuple[str, str]:
    """The forward projection as DuckDB expressions over `lon`, `lat` (degrees)."""
    proj = G.STATE_PLANE_FEET
    n, big_f, rho0 = proj.constants
    e = proj.e
    phi = f"radians(greatest(least({lat}, 90.0), -90.0))"
    t = f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {e!r} * sin({phi})) / (1 + {e!r} * sin({phi})), {e / 2!r}))"
    rho = f"({proj.a * big_f!r} * pow({t}, {n!r}))"
    theta = f"({n!r} * radians({lon} - ({proj.lon0!r})))"
    x = f"({proj.false_easting!r} + {rho} * sin({theta}) / {proj.unit!r})"
    y = f"({proj.false_northing!r} + ({rho0!r} - {rho} * cos({theta})) / {proj.unit!r})"
    return x, y


_X, _Y = _projection_sql("geometry.x", "geometry.y")
REPROJECT_SQL = f"SELECT cartodb_id, {_X} AS x, {_Y} AS y FROM shooting_victims"

_CX, _CY = _projection_sql("v.x", "v.y")
GEOFENCE_SQL = f"""
WITH ring_rows AS (
  SELECT unnest(flatten(geometry)) AS ring FROM city_limits
), verts AS (
  SELECT ring, i, {_CX} AS x, {_CY} AS y FROM (
    SELECT ring, i, ring[i] AS v FROM ring_rows, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i))
), edges AS (
  SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM verts a JOIN verts b ON a.ring = b.ring AND b.i = a.i + 1
), pts AS (
  SELECT cartodb_id, geometry, {_X} AS px, {_Y} AS py FROM shooting_victims
), judged AS (
  SELECT cartodb_id,
    sum(CASE WHEN (y1 <= py AND y2 > py AND (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) > 0)
              OR (y2 <= py AND y1 > py AND (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) < 0) THEN 1 ELSE 0 END)
      AS crossings,
    bool_or((x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts, edges WHERE px IS NOT NULL GROUP BY cartodb_id
)
SELECT p.cartodb_id, CASE WHEN j.crossings % 2 = 1 AND NOT j.on_edge THEN p.geometry END AS geometry
FROM pts p LEFT JOIN judged j USING (cartodb_id)
"""

_AX, _AY = _projection_sql("v.x", "v.y")
_LABELLED_EDGES = f"""
feats AS (
  SELECT layer, feature_id,
    CASE WHEN layer IN ('zip_code', 'police_district', 'council_district', 'house_district', 'senate_district')
         THEN CAST(CAST(trunc(TRY_CAST(trim(label) AS DECIMAL(38, 9))) AS DECIMAL(38, 0)) AS VARCHAR)
         ELSE label END AS label, geometry
  FROM area_boundaries
  UNION ALL SELECT 'city_limits', objectid, name, geometry FROM city_limits
), rings AS (
  SELECT layer, feature_id, label, row_number() OVER () AS ring_id, ring
  FROM (SELECT layer, feature_id, label, unnest(flatten(geometry)) AS ring FROM feats)
), verts AS (
  SELECT layer, feature_id, label, ring_id, i, {_AX} AS x, {_AY} AS y FROM (
    SELECT layer, feature_id, label, ring_id, i, ring[i] AS v
    FROM rings, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i))
), edges AS (
  SELECT a.layer, a.feature_id, a.label, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM verts a JOIN verts b ON a.ring_id = b.ring_id AND b.i = a.i + 1
)
"""


def _inside_sql(points: str) -> str:
    """Features strictly containing each point of `points` (pid, px, py), brute force."""
    return f"""
SELECT pid, layer, feature_id, label FROM (
  SELECT p.pid, e.layer, e.feature_id, e.label,
    sum(CASE WHEN (y1 <= py AND y2 > py AND (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) > 0)
              OR (y2 <= py AND y1 > py AND (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) < 0) THEN 1 ELSE 0 END)
      AS crossings,
    bool_or((x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM {points} p, edges e WHERE p.px IS NOT NULL GROUP BY ALL)
WHERE crossings % 2 = 1 AND NOT on_edge
"""


def _labels_select(points: str, inside: str, extra: str = "") -> str:
    cols = ",\n  ".join(
        f"(SELECT arg_min(label, feature_id) FROM {inside} i WHERE i.pid = p.pid AND i.layer = '{layer}') AS {layer}"
        for layer in C.AREA_LAYERS)
    return f"SELECT p.pid AS cartodb_id{extra},\n  {cols}\nFROM {points} p"


POINT_IN_POLYGON_SQL = "WITH " + _LABELLED_EDGES + f""",
pts AS (SELECT cartodb_id AS pid, {_X} AS px, {_Y} AS py FROM shooting_victims),
inside AS ({_inside_sql("pts")})
""" + _labels_select("pts", "inside")

_KEY = "CAST(CAST(trunc(TRY_CAST(trim(dc_key) AS DECIMAL(38, 9))) AS DECIMAL(38, 0)) AS VARCHAR)"
_RX, _RY = _projection_sql("g.x", "g.y")
GEO_ENRICH_SQL = "WITH " + _LABELLED_EDGES + f""",
raw AS (SELECT cartodb_id AS pid, {_KEY} AS key, geometry, {_X} AS px, {_Y} AS py FROM shooting_victims),
fence AS ({_inside_sql("raw")}),
firsts AS (
  SELECT key, (array_agg(geometry ORDER BY cartodb_id))[1] AS g FROM (
    SELECT {_KEY} AS key, cartodb_id, geometry FROM crime_incidents WHERE geometry IS NOT NULL)
  WHERE key IS NOT NULL GROUP BY 1
),
fixed AS (
  SELECT r.pid, CASE WHEN EXISTS (SELECT 1 FROM fence f WHERE f.pid = r.pid AND f.layer = 'city_limits')
                     THEN r.geometry ELSE f.g END AS g
  FROM raw r LEFT JOIN firsts f ON r.key = f.key
),
pts AS (SELECT pid, g, {_RX} AS px, {_RY} AS py FROM fixed),
inside AS ({_inside_sql("pts")}),
labelled AS ({_labels_select("pts", "inside", ", p.g AS geometry")})
SELECT cartodb_id, CASE WHEN neighborhood IS NOT NULL THEN geometry END AS geometry,
  zip_code, council_district, police_district, neighborhood, school_name, house_district, senate_district
FROM labelled
"""

_FENCED = "WITH " + _LABELLED_EDGES + f""",
raw AS (SELECT cartodb_id AS pid, {_KEY} AS key, geometry, {_X} AS px, {_Y} AS py FROM shooting_victims),
fence AS ({_inside_sql("raw")}),
needing AS (
  SELECT r.* FROM raw r
  WHERE NOT EXISTS (SELECT 1 FROM fence f WHERE f.pid = r.pid AND f.layer = 'city_limits')
),
inc AS (SELECT cartodb_id, {_KEY} AS dc_key, geometry FROM crime_incidents)
"""

REPAIR_CANDIDATES_SQL = _FENCED + """
SELECT cartodb_id, dc_key, geometry FROM inc WHERE dc_key IN (SELECT key FROM needing WHERE key IS NOT NULL)
"""

BACKFILL_LOCATION_SQL = _FENCED + """,
firsts AS (
  SELECT dc_key, (array_agg(geometry ORDER BY cartodb_id))[1] AS g FROM inc
  WHERE geometry IS NOT NULL AND dc_key IS NOT NULL GROUP BY 1
)
SELECT n.pid AS cartodb_id, f.g AS geometry, f.g IS NOT NULL AS repaired
FROM needing n LEFT JOIN firsts f ON n.key = f.dc_key
"""

UNION_BRANCHES_SQL = _FENCED + """,
firsts AS (
  SELECT dc_key, (array_agg(geometry ORDER BY cartodb_id))[1] AS g FROM inc
  WHERE geometry IS NOT NULL AND dc_key IS NOT NULL GROUP BY 1
)
SELECT r.pid AS cartodb_id,
  CASE WHEN n.pid IS NULL THEN r.geometry ELSE f.g END AS geometry,
  CASE WHEN n.pid IS NULL THEN 'intact' ELSE 'repaired' END AS branch
FROM raw r LEFT JOIN needing n ON r.pid = n.pid LEFT JOIN firsts f ON n.key = f.dc_key
"""

LOCATION_AUDIT_SQL = _FENCED + """
SELECT (SELECT count(*) FROM needing) AS outside_or_missing,
  (SELECT count(*) FROM inc WHERE dc_key IN (SELECT key FROM needing)) AS incident_rows,
  (SELECT count(*) FROM needing n WHERE EXISTS (
     SELECT 1 FROM inc i WHERE i.dc_key = n.key AND i.geometry IS NOT NULL)) AS repairable
"""

INVALIDATE_LOCATION_SQL = "WITH " + _LABELLED_EDGES + f""",
pts AS (SELECT cartodb_id AS pid, geometry, {_X} AS px, {_Y} AS py FROM shooting_victims),
inside AS ({_inside_sql("pts")})
SELECT pid AS cartodb_id,
  CASE WHEN EXISTS (SELECT 1 FROM inside i WHERE i.pid = p.pid AND i.layer = 'neighborhood') THEN geometry END
    AS geometry
FROM pts p
"""

AREA_YEAR_COUNTS_SQL = "WITH enriched AS (" + GEO_ENRICH_SQL + "), " + _CLEAN_VICTIMS.strip()[len("WITH "):] + """,
stacked AS (
  SELECT e.*, c.event_year, c.fatal FROM enriched e JOIN c ON e.cartodb_id = c.cartodb_id
)
SELECT layer, label, event_year AS year, count(*) AS victims, count(*) FILTER (WHERE fatal = 1) AS fatal
FROM (
  SELECT 'zip_code' AS layer, zip_code AS label, event_year, fatal FROM stacked
  UNION ALL SELECT 'council_district', council_district, event_year, fatal FROM stacked
  UNION ALL SELECT 'police_district', police_district, event_year, fatal FROM stacked
  UNION ALL SELECT 'neighborhood', neighborhood, event_year, fatal FROM stacked
  UNION ALL SELECT 'school_name', school_name, event_year, fatal FROM stacked
  UNION ALL SELECT 'house_district', house_district, event_year, fatal FROM stacked
  UNION ALL SELECT 'senate_district', senate_district, event_year, fatal FROM stacked
) WHERE label IS NOT NULL AND event_year IS NOT NULL GROUP BY 1, 2, 3
"""

SCAN_FEED_SQL = "SELECT dc_key, geometry FROM crime_incidents"

SCAN_STREET_SEGMENTS_SQL = """
SELECT seg_id AS segment_id, stname AS street_name, l_f_add, geometry FROM street_centerlines
"""

COURT_SHARDS_FINALIZE_SQL = """
SELECT shard, dc_key, c.docket_number, c.dc_number, c.otn, c.filing_date, c.status, c.court_office
FROM (SELECT shard, dc_key, unnest(cases) AS c FROM court_lookups)
"""

SINK_COURT_JSON_SQL = """
SELECT shard, c.docket_number, c.dc_number, c.otn, c.filing_date, c.status, c.court_office
FROM (SELECT shard, unnest(cases) AS c FROM court_lookups)
"""

SINK_LEDGER_CSV_SQL = """
SELECT series, TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') AS date, total FROM homicide_ledger
"""

SINK_YEARLY_GEOJSON_SQL = """
SELECT dc_key, race, sex, fatal, date, age_group, has_court_case, age, geometry, street_name, block_number,
  zip_code, council_district, police_district, neighborhood, school_name, house_district, senate_district,
  segment_id, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year
FROM published_victims WHERE TRY_CAST(substr(date, 1, 4) AS INTEGER) IS NOT NULL
"""

SINK_GZIP_JSON_SQL = SINK_YEARLY_GEOJSON_SQL

_PAGES = r"""
WITH p AS (
  SELECT page_id, series, fetched_at, api_total,
    regexp_extract(html, '(?is)<div\b[^>]*\bid\s*=\s*["'']?stats-content["'']?[^>]*>(.*?)</div\s*>', 1) AS block
  FROM stat_pages
), t AS (
  SELECT *, regexp_extract_all(block, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS tables FROM p
), s AS (
  SELECT *, coalesce(tables[1], '') AS t0, coalesce(tables[2], '') AS t1 FROM t
), c AS (
  SELECT *,
    regexp_extract_all(regexp_extract(t0, '(?is)<thead\b[^>]*>(.*?)</thead\s*>', 1),
                       '(?is)<th\b[^>]*>(.*?)</th\s*>', 1) AS h0,
    regexp_extract_all(regexp_extract(t0, '(?is)<tbody\b[^>]*>(.*?)</tbody\s*>', 1),
                       '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS b0,
    regexp_extract_all(regexp_extract(t1, '(?is)<thead\b[^>]*>(.*?)</thead\s*>', 1),
                       '(?is)<th\b[^>]*>(.*?)</th\s*>', 1) AS h1,
    regexp_extract_all(regexp_extract(t1, '(?is)<tbody\b[^>]*>(.*?)</tbody\s*>', 1),
                       '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS b1,
    regexp_extract(regexp_extract(regexp_extract(t0, '(?is)<tbody\b[^>]*>(.*?)</tbody\s*>', 1),
                                  '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), '(?is)<th\b[^>]*>(.*?)</th\s*>', 1) AS as_of_text
  FROM s
), y AS (
  SELECT *,
    list_transform(list_filter(h0, lambda x: starts_with(x, '2')), lambda x: TRY_CAST(trim(x) AS INTEGER)) AS ytd_years,
    list_transform(list_filter(h1, lambda x: starts_with(x, '2')), lambda x: TRY_CAST(trim(x) AS INTEGER)) AS closed_years
  FROM c
), f AS (
  SELECT *,
    list_reverse_sort(list_distinct(list_filter(list_concat(ytd_years, closed_years), lambda x: x IS NOT NULL))) AS years,
    list_transform(list_filter(b1, lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS annual_values,
    least(greatest(len(ytd_years) - 1, 0), len(b0)) AS k
  FROM y
), pages AS (
  SELECT *,
    CASE WHEN len(years) > 1 THEN years[2:] ELSE [] END AS annual_years,
    list_concat([api_total], list_transform(
      list_filter(CASE WHEN k > 0 THEN b0[len(b0) - k + 1:] ELSE [] END, lambda x: trim(x) <> ''),
      lambda x: TRY_CAST(trim(x) AS BIGINT))) AS ytd_values,
    TRY_STRPTIME(trim(as_of_text) || ' ' || CAST(years[1] AS VARCHAR) || ' 11:59:00', '%B %d %Y %H:%M:%S') AS as_of
  FROM f
)
"""

PAGE_YEARS_SQL = _PAGES + """
SELECT page_id, year, CAST(rank AS INTEGER) AS rank
FROM (SELECT page_id, unnest(years) AS year, unnest(range(1, len(years) + 1)) AS rank FROM pages)
"""

PAGE_AS_OF_SQL = _PAGES + "SELECT page_id, as_of FROM pages"

GATE_ALIGNED_LENGTHS_SQL = _PAGES + """
SELECT page_id, CAST(len(annual_years) AS INTEGER) AS annual_years,
  CAST(len(annual_values) AS INTEGER) AS annual_values, CAST(len(ytd_years) AS INTEGER) AS ytd_years,
  CAST(len(ytd_values) AS INTEGER) AS ytd_values,
  len(annual_years) = len(annual_values) AND len(ytd_years) = len(ytd_values) AS passed
FROM pages
"""

PAGE_ANNUAL_TOTALS_SQL = _PAGES + """
SELECT page_id, unnest(annual_years) AS year, unnest(annual_values) AS annual
FROM pages WHERE len(annual_years) = len(annual_values)
"""

PAGE_YTD_TOTALS_SQL = _PAGES + """
SELECT page_id, unnest(ytd_years) AS year, unnest(ytd_values) AS ytd
FROM pages WHERE len(ytd_years) = len(ytd_values)
"""

_YEAR_TOTALS = """,
ok AS (SELECT * FROM pages WHERE len(annual_years) = len(annual_values) AND len(ytd_years) = len(ytd_values)),
a AS (SELECT page_id, unnest(annual_years) AS year, unnest(annual_values) AS annual FROM ok),
b AS (SELECT page_id, unnest(ytd_years) AS year, unnest(ytd_values) AS ytd FROM ok),
totals AS (
  SELECT coalesce(a.page_id, b.page_id) AS page_id, coalesce(a.year, b.year) AS year, a.annual, b.ytd
  FROM a FULL OUTER JOIN b ON a.page_id = b.page_id AND a.year = b.year
)
"""

ANNUAL_YTD_TOTALS_SQL = _PAGES + _YEAR_TOTALS + "SELECT page_id, year, annual, ytd FROM totals"

GATE_YEAR_ROLLOVER_SQL = _PAGES + """
SELECT page_id, CAST(year(fetched_at) AS INTEGER) AS current_year, list_max(closed_years) AS latest_closed_year,
  coalesce(year(fetched_at) = list_max(closed_years) + 1, false) AS passed
FROM pages
"""

_STORED = """,
stored AS (SELECT series, TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') AS date, total FROM homicide_ledger)
"""

LEDGER_UPSERT_SQL = _PAGES + _STORED + """
SELECT series, date, total FROM (
  SELECT *, row_number() OVER (PARTITION BY series, date
                               ORDER BY prio DESC, fetched_at DESC NULLS LAST, page_id DESC NULLS LAST) AS rn
  FROM (SELECT series, date, total, 0 AS prio, NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS page_id FROM stored
        UNION ALL SELECT series, as_of, api_total, 1, fetched_at, page_id FROM pages)
  WHERE date IS NOT NULL)
WHERE rn = 1
"""

GATE_MONOTONIC_TOTAL_SQL = _PAGES + _STORED + """,
prev AS (
  SELECT p.page_id, p.series, p.as_of, p.api_total AS total,
    (SELECT max(s.date) FROM stored s WHERE s.series = p.series AND s.date < p.as_of) AS prev_date
  FROM pages p
)
SELECT page_id, series, as_of, total, prev_date,
  (SELECT any_value(s.total) FROM stored s WHERE s.series = prev.series AND s.date = prev.prev_date) AS prev_total,
  NOT coalesce(prev_date IS NOT NULL AND year(prev_date) = year(as_of) AND total < (
    SELECT any_value(s.total) FROM stored s WHERE s.series = prev.series AND s.date = prev.prev_date), false)
    AS passed
FROM prev
"""

LATEST_PER_SERIES_SQL = _PAGES + _STORED + """,
l AS (SELECT series, max(date) AS last_date, arg_max(total, date) AS last_total FROM stored
      WHERE date IS NOT NULL GROUP BY 1),
lp AS (SELECT series, api_total AS latest_year_ytd, list_max(closed_years) AS latest_closed_year FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY fetched_at DESC, page_id DESC) AS rn FROM pages)
  WHERE rn = 1)
SELECT coalesce(l.series, lp.series) AS series, last_date, last_total, latest_year_ytd, latest_closed_year
FROM l FULL OUTER JOIN lp ON l.series = lp.series
"""

SINK_YEAR_TOTALS_SQL = _PAGES + _YEAR_TOTALS + """,
latest AS (SELECT page_id, series FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY fetched_at DESC, page_id DESC) AS rn FROM pages)
  WHERE rn = 1)
SELECT l.series, t.year, t.annual, t.ytd FROM latest l JOIN totals t ON l.page_id = t.page_id
"""

HOMICIDE_YEAR_END_FORECAST_SQL = _PAGES + _YEAR_TOTALS + """,
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok)
  WHERE rn = 1),
agg AS (
  SELECT l.series, l.years[1] AS year, l.api_total AS ytd,
    CAST(count(*) FILTER (WHERE t.year <> l.years[1] AND t.annual IS NOT NULL AND t.ytd IS NOT NULL) AS INTEGER)
      AS training_years,
    sum(t.annual) FILTER (WHERE t.year <> l.years[1] AND t.annual IS NOT NULL AND t.ytd IS NOT NULL) AS sa,
    sum(t.ytd) FILTER (WHERE t.year <> l.years[1] AND t.annual IS NOT NULL AND t.ytd IS NOT NULL) AS sy
  FROM latest l JOIN totals t ON l.page_id = t.page_id GROUP BY 1, 2, 3
)
SELECT series, year, ytd, training_years,
  CASE WHEN training_years > 0 AND sy <> 0 THEN sa / sy END AS ratio,
  ytd * CASE WHEN training_years > 0 AND sy <> 0 THEN sa / sy END AS forecast
FROM agg
"""

REPEAT_LOCATIONS_SQL = f"""
WITH g AS ({GEO_ENRICH_SQL}),
e AS ({EVENT_TIMESTAMP_SQL}),
r AS (
  SELECT g.geometry.x AS lon, g.geometry.y AS lat, e.year, v.fatal
  FROM g JOIN e USING (cartodb_id) JOIN shooting_victims v USING (cartodb_id)
  WHERE g.geometry IS NOT NULL AND e.year IS NOT NULL
),
py AS (SELECT lon, lat, year, count(*) AS victims, count(*) FILTER (WHERE fatal = 1) AS fatal
       FROM r GROUP BY 1, 2, 3)
SELECT lon, lat, CAST(count(*) AS INTEGER) AS years, sum(victims) AS victims, sum(fatal) AS fatal,
  min(year) AS first_year, max(year) AS last_year, list_sort(list(year)) AS year_list
FROM py GROUP BY 1, 2 HAVING count(*) >= 2
"""

COURT_CASE_DELAY_SQL = _CLEAN_VICTIMS + """, incidents AS (
  SELECT key, CAST(min(event_time) AS DATE) AS day FROM c WHERE key IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
), filings AS (
  SELECT '20' || u.c.dc_number AS key, TRY_CAST(u.c.filing_date AS DATE) AS filed_on
  FROM (SELECT unnest(cases) AS c FROM court_lookups) u WHERE regexp_full_match(u.c.filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), spans AS (
  SELECT year(day) AS year,
    (SELECT min(filed_on) FROM filings f WHERE f.key = i.key AND filed_on >= day) - day AS delay,
    (SELECT CAST(max(looked_up_at) AS DATE) FROM court_lookups l WHERE l.dc_key = i.key) - day AS followed
  FROM incidents i
), counted AS (
  SELECT d.year, d.delay AS days, count(*) AS filed,
    (SELECT count(*) FROM spans s WHERE s.year = d.year AND coalesce(s.delay, s.followed) >= d.delay) AS at_risk
  FROM spans d WHERE d.delay IS NOT NULL GROUP BY d.year, d.delay
)
SELECT CAST(year AS INTEGER) AS year, CAST(days AS INTEGER) AS days, at_risk, filed,
  1 - product(1 - filed / at_risk) OVER (PARTITION BY year ORDER BY days) AS share
FROM counted
"""

WEEKLY_COURT_UPDATE_SQL = """
SELECT dc_key, (SELECT count(*) FROM court_lookups l WHERE l.dc_key = p.dc_key) AS lookups,
  (SELECT count(DISTINCT u.c.docket_number) FROM (SELECT dc_key, unnest(cases) AS c FROM court_lookups) u WHERE u.dc_key = p.dc_key) AS cases,
  (SELECT max(looked_up_at) FROM court_lookups l WHERE l.dc_key = p.dc_key) AS last_looked_up
FROM (SELECT DISTINCT dc_key FROM published_victims WHERE dc_key IS NOT NULL) p
"""

REPAIR_ACCURACY_SQL = _FENCED + f""",
timed AS (
  SELECT cartodb_id AS pid, CAST(year(TRY_STRPTIME(substr(date_, 1, 10) || ' ' || coalesce(nullif("time", '<Null>'), '00:00:00'),
                                                   '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year FROM shooting_victims
), firsts AS (
  SELECT dc_key, (array_agg(geometry ORDER BY cartodb_id))[1] AS g FROM inc
  WHERE geometry IS NOT NULL AND dc_key IS NOT NULL GROUP BY 1
), errors AS (
  SELECT year, sqrt(pow(px - {_RX}, 2) + pow(py - {_RY}, 2)) AS feet
  FROM raw r JOIN timed USING (pid) JOIN firsts f ON r.key = f.dc_key WHERE r.pid NOT IN (SELECT pid FROM needing)
)
SELECT year, count(*) AS compared, quantile_cont(feet, 0.5) AS median_ft, quantile_cont(feet, 0.9) AS p90_ft
FROM errors GROUP BY year
"""
