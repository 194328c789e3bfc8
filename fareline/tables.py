"""Readers for the input tables, stored as Parquet under one folder.

Each reader binds the stored columns to the fixed schema (by name, with casts),
so a job never depends on whatever else a file carries, and column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schemas
from fareline.session import use_utc

TRIPS = "trip_records"
ROUTES = "route_records"
TRIP_MESSAGES = "trip_messages"
ROUTE_MESSAGES = "route_messages"
RESULT_MESSAGES = "result_messages"
METRIC_STORE = "metric_store"
ROUTE_REQUESTS = "route_requests"

#: Files that a micro-batch reads at most unless the caller says otherwise.
MAX_FILES_PER_TRIGGER = 1000

SCHEMAS = {
    TRIPS: schemas.TRIP,
    ROUTES: schemas.ROUTE,
    TRIP_MESSAGES: schemas.MESSAGE,
    ROUTE_MESSAGES: schemas.MESSAGE,
    RESULT_MESSAGES: schemas.MESSAGE,
    METRIC_STORE: schemas.METRIC,
    ROUTE_REQUESTS: schemas.ROUTE_REQUEST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    use_utc(spark)
    return bind(spark.read.parquet(table_path(tables_dir, name)), SCHEMAS[name])


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one named table: new files become new micro-batches.

    The table may be one file, a folder of part files (both ``<name>.parquet``) or
    several of either (``<name>-*.parquet``).  A micro-batch takes at most
    ``max_files_per_trigger`` files, so a backlog is worked off in bounded steps.
    """
    use_utc(spark)
    files = str(max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files)
    return bind(reader.parquet(f"{tables_dir.rstrip('/')}/{{{name},{name}-*}}.parquet"), SCHEMAS[name])


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, TRIPS)


def route_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, ROUTES)
