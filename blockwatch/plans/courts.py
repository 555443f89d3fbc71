"""Court portal work: choose and split incident numbers for outside fetchers, then combine the
results the fetchers land into one case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.operators import courts as CO
from blockwatch.operators.versions import current_version, publish_version
from blockwatch.sinks import files as FS
from blockwatch.sources.tables import CASE_FIELDS


class NoShardResults(RuntimeError):
    """No shard has landed any result; the combined table is left as it is."""


def court_worklist(published: DataFrame, nprocs: int = 10, n: int | None = None, seed: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """Distinct published incident numbers (optionally a seeded sample of n), split into nprocs
    chunks; with out_dir, one work-list file per chunk (folders chunk=<k>)."""
    keys = CO.sample_keys(published, n, seed) if n is not None else CO.distinct_keys(published)
    work = CO.key_worklist(keys, nprocs)
    bad = work.where((F.col("chunk") < 0) | (F.col("chunk") >= nprocs))
    if bad.limit(1).count():
        raise ValueError("chunk number outside [0, nprocs)")
    if out_dir:
        work.repartition("chunk").write.mode("overwrite").partitionBy("chunk").option("header", True).csv(out_dir)
    return work


def combined_cases(lookups: DataFrame) -> DataFrame:
    """One row per case element over all shards, nothing deduplicated."""
    return CO.combine_shards(lookups).select("shard", "dc_key", *CASE_FIELDS)


def court_shards_finalize(lookups: DataFrame, out_dir: str | None, dry_run: bool = False) -> DataFrame:
    """Replace the combined case table at `out_dir` whole: readers find it as its current version. Fail,
    with the version before left current, when no shard results exist. A dry run writes nothing."""
    if lookups.limit(1).count() == 0:
        raise NoShardResults("no court lookup results have landed")
    cases = combined_cases(lookups)
    if out_dir and not dry_run:
        return cases.sparkSession.read.parquet(publish_version(cases, out_dir))
    return cases


def current_cases(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The case table that the last weekly update under `out_dir` published, or None before the first."""
    path = current_version(spark, f"{out_dir}/cases")
    return spark.read.parquet(path) if path else None


def weekly_court_update(published: DataFrame, lookups: DataFrame, out_dir: str, nprocs: int = 10) -> DataFrame:
    """Write the next work lists for the fetchers, publish the cases landed so far as the current case
    table, and return what is answered for each published incident.

    Work lists come first, as the first week has no results yet. Without any result, or when stopped, the
    case table before stays current.
    """
    court_worklist(published, nprocs, out_dir=f"{out_dir}/worklist")
    court_shards_finalize(lookups, f"{out_dir}/cases")
    return CO.answers(published, lookups)


def write_court_json(lookups: DataFrame, out_dir: str, sharded: bool = True, dry_run: bool = False) -> bool:
    """Case objects of the lookups as JSON arrays, per shard or in one file; False on a dry run."""
    if dry_run:
        return False
    FS.write_case_arrays(CO.combine_shards(lookups), out_dir, sharded)
    return True
