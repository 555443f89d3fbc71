"""Data-quality gates. Each returns a small result DataFrame; `observed` measures the same while rows are stored."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blockwatch.functions import clean as C

# Accepted row-count change against the published archive: at most this many more rows...
MAX_GROWTH = 100
# ...and at most this many fewer.
MAX_SHRINK = 10


def _two_counts(first: DataFrame, second: DataFrame, a: str, b: str) -> DataFrame:
    """Row counts of two DataFrames in one single-row result, from one union pass."""
    tagged = first.select(F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        second.select(F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    return tagged.agg(F.coalesce(F.sum("__a"), F.lit(0)).cast("long").alias(a),
                      F.coalesce(F.sum("__b"), F.lit(0)).cast("long").alias(b))


def null_keys(victims: DataFrame, key: str = "dc_key") -> DataFrame:
    """One row: null_keys (null, not empty, keys) and passed."""
    return victims.agg(F.count_if(F.col(key).isNull()).alias("null_keys")) \
        .withColumn("passed", F.col("null_keys") == 0)


def row_drift(new: DataFrame, old: DataFrame, max_growth: int = MAX_GROWTH,
              max_shrink: int = MAX_SHRINK) -> DataFrame:
    """One row: new_rows, old_rows, passed. An empty archive skips the check (passes)."""
    both = _two_counts(new, old, "new_rows", "old_rows")
    return both.withColumn("passed", drift_accepted(F.col("new_rows"), F.col("old_rows"), max_growth, max_shrink))


def drift_accepted(new: Column | int, old: Column | int, max_growth: int = MAX_GROWTH, max_shrink: int = MAX_SHRINK) -> Column | bool:
    """Whether `new` rows may replace `old` ones, for numbers as for columns."""
    return (old == 0) | ((new - old <= max_growth) & (old - new <= max_shrink))


def rows_preserved(before: DataFrame, after: DataFrame) -> DataFrame:
    return _two_counts(before, after, "rows_before", "rows_after").withColumn("passed", F.col("rows_before") == F.col("rows_after"))


def contract_rules(geometry: str = "geometry") -> dict[str, Column]:
    """Published field rules on cleaned rows; each Column is true where a row breaks the rule."""
    g = F.col(geometry)

    def bad_coord(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))

    return {
        "null_key": F.col("dc_key").isNull(),
        "key_ends_dot0": F.coalesce(F.col("dc_key").endswith(".0"), F.lit(False)),
        "bad_sex": ~F.coalesce(F.col("sex").isin("M", "F"), F.lit(False)),
        "null_date": F.col("date").isNull(),
        "bad_race": ~F.coalesce(F.col("race").isin(*C.RACE_CODES, C.RACE_OTHER), F.lit(False)),
        "bad_age_group": ~F.coalesce(F.col("age_group").isin(*C.AGE_GROUPS), F.lit(False)),
        "bad_geometry": g.isNotNull() & (bad_coord(g["x"]) | bad_coord(g["y"])),
    }


def contract(rows: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row per rule: rule, violations, passed. A single pass over the rows."""
    rules = contract_rules(geometry)
    counts = rows.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules
    ])).alias("r")).select("r.rule", "r.violations")
    return stacked.withColumn("passed", F.col("violations") == 0)


def observed(rows: DataFrame, geometry: str = "geometry") -> tuple[DataFrame, Observation]:
    """The same rows, and an observation that holds their number, the violations of each contract rule and
    the rows that break any rule (`broken_rows`), once they have been stored. The counts come from the pass
    that stores the rows."""
    seen = Observation()
    rules = contract_rules(geometry)
    return rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(reduce(or_, rules.values()), 1)).alias("broken_rows"), *[
        F.count(F.when(broken, 1)).alias(rule) for rule, broken in rules.items()]), seen
