"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "blockwatch") -> SparkSession:
    """A local session with adaptive execution on, UTC session time and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder named by spark.checkpoint.dir.

    On a cluster the setting must be present. Only a local session without it gets a fresh
    private folder, so that development runs work out of the box.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one written table or file set."""
    return f"{shared_dir(spark)}/blockwatch/{name}/{uuid.uuid4().hex}"


def reuse(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that several later steps read. Its lineage is short and deterministic, so
    a lost partition is simply recomputed."""
    return df.persist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, dropping its lineage."""
    shared_dir(df.sparkSession)
    kept = df.persist()
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    its own tasks, and the optimizer knows the table's size when it picks join strategies.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
