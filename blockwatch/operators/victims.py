"""Victim records: cleaning, location repair, area labels, street blocks and court flags.

All functions take and return DataFrames keyed by a stable row id (the feed's `cartodb_id`) and
keep every input row, unless their name says they filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions import clean as C
from blockwatch.functions import geometry as G
from blockwatch.operators import spatial as SP
from blockwatch.operators.sizing import broadcast_if_small
from blockwatch.operators.spread import left_join_spread
from blockwatch.session import written

ROW_ID = "cartodb_id"
# Blocks at least this long (feet) keep their match but publish no street fields.
LONG_BLOCK_FEET = 5200.0
# Radius (feet) of the block search the street match is published for.
STREET_RADIUS = 200.0
# Radius (feet) of the first round of the any-distance nearest-block search; later rounds widen it.
NEAREST_START_RADIUS = 800.0

CONTRACT_FIELDS = [
    "dc_key", "race", "sex", "fatal", "date", "age_group", "has_court_case", "age", "geometry",
    "street_name", "block_number", "zip_code", "council_district", "police_district", "neighborhood",
    "school_name", "house_district", "senate_district", "segment_id",
]


def cleaned(victims: DataFrame) -> DataFrame:
    """Add the cleaned fields next to the raw ones: key, event_time, year, date, race_code,
    age_value, age_group, is_fatal."""
    ev = C.event_time("date_", "time")
    age = C.age_number("age")
    return (
        victims.withColumn("key", C.canonical_key("dc_key"))
        .withColumn("event_time", ev)
        .withColumn("event_year", F.year("event_time"))
        .withColumn("date", C.published_date_text("event_time"))
        .withColumn("race_code", C.race_category("race", "latino"))
        .withColumn("age_value", age)
        .withColumn("age_group", C.age_group("age_value"))
        .withColumn("is_fatal", C.fatal_flag("fatal"))
    )


def feet(pt: str = "geometry"):
    return G.project_point(pt)


# ---------------------------------------------------------------- boundaries

def boundary_table(area_boundaries: DataFrame, city_limits: DataFrame | None = None) -> DataFrame:
    """(layer, feature_id, label, geometry in feet) with numeric labels as whole digits; the city
    limits join as layer 'city_limits' when given."""
    areas = area_boundaries.select(
        "layer", "feature_id", C.normalised_label("layer", "label").alias("label"), "geometry")
    if city_limits is not None:
        city = city_limits.select(
            F.lit("city_limits").alias("layer"), F.col("objectid").alias("feature_id"),
            F.col("name").alias("label"), "geometry")
        areas = areas.unionByName(city)
    return areas.withColumn("geometry", G.project_polygon("geometry"))


def area_index(boundaries_feet: DataFrame) -> DataFrame:
    return SP.polygon_index(boundaries_feet, ["layer", "feature_id", "label"])


def with_hits(df: DataFrame, index: DataFrame, pt: str = "geometry") -> DataFrame:
    """Attach `hits`, the indexed features strictly containing the (lon/lat) point `pt`."""
    p = G.project_point(pt)
    located = SP.locate_points(df.withColumn("__px", p["x"]).withColumn("__py", p["y"]), index, "__px", "__py")
    return located.drop("__px", "__py")


def geofence(victims: DataFrame, city_index: DataFrame, pt: str = "geometry") -> DataFrame:
    """Null every point not strictly inside the city; rows are kept."""
    return with_hits(victims, city_index, pt).withColumn(
        pt, F.when(F.size("hits") > 0, F.col(pt))).drop("hits")


def label_areas(df: DataFrame, index: DataFrame, layers=C.AREA_LAYERS, pt: str = "geometry") -> DataFrame:
    """One label column per layer: the lowest feature_id strictly containing the point, or null."""
    located = with_hits(df, index, pt)
    for layer in layers:
        located = located.withColumn(layer, SP.first_hit_label(layer))
    return located.drop("hits")


# ---------------------------------------------------------------- incident repair

def first_incident(incidents: DataFrame, with_point: bool = False) -> DataFrame:
    """One incident per canonical key, the lowest cartodb_id (among rows with a point when
    `with_point`): (dc_key, cartodb_id, geometry). A grouped min with map-side combine, so a key
    repeated across many rows never gathers its rows in one task."""
    inc = incidents.select(C.canonical_key("dc_key").alias("dc_key"), "cartodb_id", "geometry") \
        .where(F.col("dc_key").isNotNull())
    if with_point:
        inc = inc.where(F.col("geometry").isNotNull())
    return inc.groupBy("dc_key").agg(F.min(F.struct("cartodb_id", "geometry")).alias("m")) \
        .select("dc_key", "m.cartodb_id", "m.geometry")


def needed_keys(keys: DataFrame) -> DataFrame:
    """Distinct keys of the victims needing repair, stored, and broadcast when their checked count
    allows, so the incident feed is filtered map-side instead of shuffled in full."""
    stored = written(keys.where(F.col(keys.columns[0]).isNotNull()).distinct(), "needed_keys")
    return broadcast_if_small(stored)


def repair_candidates(needing: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incident rows whose canonical key belongs to a victim needing repair (`needing` has `key`).
    Each incident row appears once; repeated incident rows stay."""
    keys = needed_keys(needing.select(F.col("key").alias("dc_key")))
    inc = incidents.select("cartodb_id", C.canonical_key("dc_key").alias("dc_key"), "geometry")
    return inc.join(keys, "dc_key", "left_semi").select("cartodb_id", "dc_key", "geometry")


def backfill(needing: DataFrame, incidents: DataFrame, pt: str = "geometry") -> DataFrame:
    """Fill `pt` from the first located incident with the same key. Only keys of `needing` are
    aggregated, so the incident feed is cut down by a semi join before any shuffle."""
    keys = needed_keys(needing.select(F.col("key").alias("__k")))
    relevant = incidents.withColumn("__k", C.canonical_key("dc_key")).join(keys, "__k", "left_semi").drop("__k")
    firsts = first_incident(relevant, with_point=True).select(
        F.col("dc_key").alias("__k"), F.col("geometry").alias("__fill"))
    return needing.join(firsts, needing["key"] == firsts["__k"], "left") \
        .withColumn(pt, F.coalesce(F.col(pt), F.col("__fill"))).drop("__k", "__fill")


def repaired_branches(victims: DataFrame, incidents: DataFrame, city_index: DataFrame,
                      pt: str = "geometry") -> DataFrame:
    """Geofence, then recombine intact rows with backfilled ones: adds `branch`.

    Intact rows never move; only the (small) set of rows without a point is joined to incidents.
    """
    fenced = geofence(victims, city_index, pt)
    intact = fenced.where(F.col(pt).isNotNull()).withColumn("branch", F.lit("intact"))
    needing = fenced.where(F.col(pt).isNull())
    repaired = backfill(needing, incidents, pt).withColumn("branch", F.lit("repaired"))
    return intact.unionByName(repaired)


def geo_enrich(victims: DataFrame, incidents: DataFrame, index: DataFrame, pt: str = "geometry",
               city_layer: str = "city_limits") -> DataFrame:
    """Geofence, repair, label the seven areas, then null points with no neighborhood.

    One pass over the victims, which are never shuffled for the lookups: `index` covers the city
    limits (as layer `city_layer`) and the seven area layers, so one broadcast lookup both
    geofences the point and labels it. Victims outside the city join the first located incident of
    their key (the incident side is cut to the needed keys first, and adaptive execution
    broadcasts it when small); only those rows are looked up a second time, at the repaired point.
    """
    located = with_hits(victims, index, pt)
    inside = F.exists("hits", lambda h: h["layer"] == F.lit(city_layer))
    flagged = located.withColumn("__inside", inside).withColumn(
        "__need", F.when(~F.col("__inside"), F.col("key")))
    keys = needed_keys(flagged.where(F.col("__need").isNotNull()).select(F.col("__need").alias("__k")))
    relevant = incidents.withColumn("__k", C.canonical_key("dc_key")).join(keys, "__k", "left_semi").drop("__k")
    firsts = first_incident(relevant, with_point=True).select(
        F.col("dc_key").alias("__need"), F.col("geometry").alias("__fill"))
    # Most victims need no repair. Each gets a key of its own that matches nothing, so that they do
    # not all meet in one partition when the join is a shuffle.
    spread = F.concat(F.lit("none "), F.xxhash64(*victims.columns).cast("string"))
    flagged = flagged.withColumn("__need", F.coalesce("__need", spread))
    filled = flagged.join(firsts, "__need", "left").withColumn(
        "__repaired", F.when(~F.col("__inside"), F.col("__fill")))
    relabelled = with_hits(filled.withColumnRenamed("hits", "__hits0"), index, "__repaired")
    final_hits = F.when(F.col("__inside"), F.col("__hits0")).otherwise(F.col("hits"))
    out = relabelled.withColumn("hits", final_hits).withColumn(
        pt, F.when(F.col("__inside"), F.col(pt)).otherwise(F.col("__repaired")))
    for layer in C.AREA_LAYERS:
        out = out.withColumn(layer, SP.first_hit_label(layer))
    return out.drop("hits", "__hits0", "__inside", "__need", "__fill", "__repaired") \
        .withColumn(pt, F.when(F.col("neighborhood").isNotNull(), F.col(pt)))


# ---------------------------------------------------------------- street blocks

def block_edges(blocks: DataFrame) -> DataFrame:
    return SP.line_edge_rows(blocks, "segment_id")


def point_locations(df: DataFrame, pt: str = "geometry") -> DataFrame:
    """Rows with a point, plus its projected `x`, `y` in feet."""
    p = G.project_point(pt)
    return df.where(F.col(pt).isNotNull()).withColumn("x", p["x"]).withColumn("y", p["y"])


def nearest_blocks(df: DataFrame, blocks: DataFrame, pt: str = "geometry") -> DataFrame:
    """Every row with a point, plus `line_id` (its nearest block at any distance) and `distance`.

    The search runs once per distinct location, so many victims at one spot cost one search and
    never pile into one task.
    """
    located = point_locations(df, pt)
    nearest = SP.nearest_line(located.select("x", "y").distinct(), block_edges(blocks), NEAREST_START_RADIUS)
    return located.join(nearest, ["x", "y"])


def within_radius_pairs(df: DataFrame, blocks: DataFrame, pt: str = "geometry",
                        radius: float = STREET_RADIUS) -> DataFrame:
    """Every (row, block) pair closer than `radius`: row columns + line_id, distance."""
    located = point_locations(df, pt)
    pairs = SP.pairs_within(located.select("x", "y").distinct(), block_edges(blocks), radius)
    return located.join(pairs, ["x", "y"])


def attach_blocks(df: DataFrame, blocks: DataFrame, pt: str = "geometry",
                  max_length: float = LONG_BLOCK_FEET) -> DataFrame:
    """Add segment_id (text), street_name and block_number (double) of the nearest block when it
    is shorter than `max_length`; null otherwise, and for rows without a point. Rows at a point that
    very many share, or without a point, are spread over tasks."""
    locations = written(point_locations(df, pt).groupBy("x", "y").agg(F.count(F.lit(1)).alias("rows")), "victim_locations")
    nearest = SP.nearest_line(locations.select("x", "y"), block_edges(blocks), NEAREST_START_RADIUS)
    info = blocks.select(F.col("segment_id").alias("line_id"), "street_name", "block_number", "length")
    kept = nearest.join(info, "line_id").where(F.col("length") < max_length).select(
        "x", "y",
        F.col("line_id").cast("string").alias("__segment_id"),
        F.col("street_name").alias("__street_name"),
        F.col("block_number").cast("double").alias("__block_number"),
    )
    p = G.project_point(pt)
    keyed = df.withColumn("x", p["x"]).withColumn("y", p["y"])
    return (
        left_join_spread(keyed, kept, ["x", "y"], locations)
        .withColumn("segment_id", F.col("__segment_id"))
        .withColumn("street_name", F.col("__street_name"))
        .withColumn("block_number", F.col("__block_number"))
        .drop("x", "y", "__segment_id", "__street_name", "__block_number")
    )


# ---------------------------------------------------------------- court cases

def case_keys(lookups: DataFrame) -> DataFrame:
    """Distinct incident keys with a court case: '20' followed by a non-null dc_number. Takes landed
    lookups, or the combined case table made from them."""
    cases = lookups.select(F.explode("cases.dc_number").alias("dc_number")) if "cases" in lookups.columns else lookups
    return cases.where(F.col("dc_number").isNotNull()) \
        .select(F.concat(F.lit("20"), F.col("dc_number")).alias("__case_key")).distinct()


def flag_court_cases(df: DataFrame, lookups: DataFrame, key: str = "key") -> DataFrame:
    """Add has_court_case: whether the canonical `key` has any case; never null, rows never
    multiply (the case side is distinct)."""
    keys = case_keys(lookups).withColumn("__hit", F.lit(True))
    return df.join(keys, df[key] == keys["__case_key"], "left") \
        .withColumn("has_court_case", F.coalesce(F.col("__hit"), F.lit(False))) \
        .drop("__case_key", "__hit")
