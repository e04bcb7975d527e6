"""Tables: views, overwritten marts, typed catalog tables and appends."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow.sources.tableset import TableSet


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a temporary view (staging models are views)."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return it read back.

    The rows go to a new folder first (see ``TableSet``), so ``df`` may read the
    table itself, and a write that fails leaves the earlier rows in place.
    """
    tables = TableSet(df.sparkSession, path)
    tables.stage(df, "rows")
    tables.commit()
    return tables.read("rows")


def read_materialized(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The table at ``path`` as ``materialize_table`` left it last; with ``schema``,
    a table that was never written has no rows."""
    return TableSet(spark, path).read("rows", schema)


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read again, for steps that use
    it more than once and a planner that knows its size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table at ``path``.  With its ``schema``, Spark opens no file to find that
    out, and a table that holds no rows yet can be read too."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, form: str = "parquet") -> DataFrame:
    """The table at ``path``; without rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, ddl: str, location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table with column list ``ddl``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{where}")


def insert_select(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column position; a rerun appends again."""
    df.write.insertInto(table)


def scan_external_json(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the JSON-lines files at ``path`` as temporary view ``name``
    with an inferred schema (for one-off imports; drop it with
    ``spark.catalog.dropTempView(name)`` after use)."""
    df = spark.read.json(path)
    df.createOrReplaceTempView(name)
    return df
