"""Judge URLs by allow and block rules on hosts and paths, as a range join of sorted keys.

A host key is the host's labels in reverse, each closed by a dot: www.example.net becomes
`net.example.www.`. All hosts under example.net then lie in one interval, from `net.example.` up to
`net.example/`, as no host holds a slash and the slash follows the dot. Intervals of two rules are
nested or apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host and path), like ("block", "example.com/de/")."""
    return spark.createDataFrame(rules, "verdict string, rule string")


def _boundaries(rules: DataFrame) -> DataFrame:
    """Every key at which the set of active rules changes, with the rules active from there on.

    The stack at a boundary holds the rules of all enclosing hosts. A rule's enclosing hosts are
    the prefixes of its own key at each dot, so stacks come from a join on equal keys.
    """
    parts = rules.filter("rule is not null and verdict is not null").distinct().select(
        F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("host"), "rule", "verdict",
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("path"))
    parts = parts.withColumn("key", host_key(F.col("host")))
    own = parts.groupBy("key").agg(F.collect_list(F.struct("path", "rule", "verdict")).alias("rules"))
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    prefixes = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.concat(F.array_join(F.slice("labels", 1, n), "."), F.lit(".")))
    nested = own.select("key", labels.alias("labels")).select("key", F.explode(prefixes).alias("outer_key"))
    stacks = nested.join(own.withColumnRenamed("key", "outer_key"), "outer_key").groupBy("key").agg(
        F.flatten(F.collect_list("rules")).alias("full"),
        F.flatten(F.collect_list(F.when(F.col("outer_key") != F.col("key"), F.col("rules")))).alias("rest"))
    start = stacks.select(F.col("key").alias("at"), F.lit(1).alias("opens"), F.col("full").alias("stack"))
    stop = stacks.select(F.expr("concat(substring(key, 1, length(key) - 1), '/')").alias("at"), F.lit(0).alias("opens"), F.col("rest").alias("stack"))
    return start.union(stop)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL, or `default`.

    `rules` has columns rule (host and path, like `example.com/de/`) and verdict. A rule fits its
    host and all hosts below it, if the URL's path starts with the rule's path; of two equally long
    rules the one later in code-point order wins. A URL without a path fits no rule with one.

    Distinct hosts and rule boundaries are range-partitioned by key and swept in order. The last
    boundary passed holds the stack of active rules; each partition starts from the last boundary
    of those before it. Pages then join their host's stack, and choose by path.

    Returns one row per page: `page` (the input row as a struct, so that no column name can clash),
    host, path, rule (null if none fits) and verdict. A null URL, or one without `://`, has an empty
    host and path, and gets the default unless a rule for the empty host exists.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    rows = rows.withColumns({"host": url_host(F.col("page").getField(url)), "path": url_path(F.col("page").getField(url))})
    hosts = rows.select("host").distinct().select(host_key(F.col("host")).alias("at"), F.lit(2).alias("opens"),
                                                  F.lit(None).cast("array<struct<path:string,rule:string,verdict:string>>").alias("stack"), "host")
    events = _boundaries(rules).withColumn("host", F.lit(None).cast("string")).unionByName(hosts)
    events = written(events.repartitionByRange("at", "opens", "host").withColumn("part", F.spark_partition_id()), "url_events")

    place = F.struct("at", "opens")
    last = events.filter("stack is not null").groupBy("part").agg(F.max_by("stack", place).alias("last"))
    parts = events.select("part").distinct().join(last, "part", "left")
    carried = parts.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    active = (events.withColumn("passed", F.last("stack", ignorenulls=True).over(sweep)).filter("host is not null")
              .join(carried, "part").select(F.col("host").alias("swept"), F.coalesce("passed", "carried").alias("stack")))
    active = written(active.filter(F.size("stack") > 0), "url_stacks")

    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.char_length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    judged = rows.join(active, F.col("host") == F.col("swept"), "left").withColumn("best", best)
    return judged.select("page", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
