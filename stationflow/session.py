"""Session settings and shared locations used by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationflow.schemas import INPUT_TABLES

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Buckets, dates and times of day are all defined in UTC; a session left
    on a local zone would shift every one of them.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within the block, the session's setting ``name`` is ``value``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``.  A local session without one gets a
    folder under its warehouse; on a cluster that could be one machine's own
    disk, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stationflow"
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/stationflow/{name}/run-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder (``<data_dir>/<name>.parquet``),
    read with its declared schema when it is one of the known inputs."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when it arrives in fewer splits than the
    cluster has cores.

    A Parquet row group or a whole-file JSON document is one split, so a
    small table written as one row group is scanned by a single task.
    Below the default parallelism the rows are redistributed round-robin,
    so the projections and aggregations after the scan use every core
    (filters are still evaluated below the redistribution, where Catalyst
    pushes them).  An input that is already split widely, as any large
    table is, is left alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_fact_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A large input table, spread over the cluster when it has few splits."""
    return spread(read_table(spark, data_dir, name))
