"""The stored metric history: lookups, the table sink and its round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline.functions import hour_start
from fareline.schemas import METRIC_COLUMNS
from fareline.sources.metrics_table import MetricsTable
from fareline.sources.results_topic import declared_fields, decode_metric_envelopes

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


#: Metrics with a value for each route, and with one for each transport type; the others have one value.
PER_ROUTE = (S.TOTAL_PASSENGERS_PER_ROUTE, S.AVAILABLE_SEATS_PER_ROUTE, S.OCCUPANCY_PERCENTAGE_PER_TRIP)
PER_TYPE = (S.AVERAGE_PASSENGERS_PER_TYPE, S.TYPE_WITH_MAX_PASSENGERS, S.LEAST_OCCUPIED_ROUTE_PER_TYPE)


def with_series(store: DataFrame) -> DataFrame:
    """``store`` with ``series_route`` and ``series_type``, which tell the series of one
    metric apart; rows without their series' route or type are left out."""
    per_route, per_type = F.col("metric_type").isin(*PER_ROUTE), F.col("metric_type").isin(*PER_TYPE)
    known = ~(per_route & F.col("route_id").isNull()) & ~(per_type & F.col("transport_type").isNull())
    return store.where(known).withColumns(
        {"series_route": F.when(per_route, F.col("route_id")), "series_type": F.when(per_type, F.col("transport_type"))}
    )


def latest_metrics(store: DataFrame) -> DataFrame:
    """The newest row of every metric series, by time and then by id, unchanged."""
    values = [c for c in METRIC_COLUMNS if c not in ("ts", "metric_id")]
    newest = F.max(F.struct("ts", "metric_id", *values)).alias("row")
    rows = with_series(store).groupBy(F.col("metric_type").alias("series"), "series_route", "series_type").agg(newest)
    return rows.select(*[F.col(f"row.{c}").alias(c) for c in METRIC_COLUMNS])


def metric_hourly_summary(store: DataFrame) -> DataFrame:
    """The running values of every metric series condensed to one row per UTC clock hour.

    A row has the hour's newest value (by time, then id) with its labels, the lowest and the
    highest value, and the number of rows.  NaN is no lowest or highest value."""
    labels = ["route_id", "transport_type", "passenger_name"]
    number = F.when(~F.isnan("value"), F.col("value"))
    hours = with_series(store).groupBy("metric_type", "series_route", "series_type", hour_start().alias("window_start")).agg(
        F.count("*").alias("row_count"), F.max(F.struct("ts", "metric_id", "value", *labels)).alias("last"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
    )
    return hours.select(
        "metric_type", "window_start", *[f"last.{c}" for c in labels], "row_count", F.col("last.value").alias("last_value"),
        "min_value", "max_value",
    )


def list_metrics(store: DataFrame) -> DataFrame:
    """Every stored metric row, unchanged, in no particular order."""
    return store.select(*METRIC_COLUMNS)


def metric_by_id(store: DataFrame, metric_id: str | Column) -> DataFrame:
    """The row whose id denotes the same UUID (hex digits compared without
    regard to case); no row when absent or when the id is not a UUID."""
    wanted = F.lit(metric_id) if isinstance(metric_id, str) else metric_id
    valid = wanted.rlike(UUID_TEXT)
    return store.where(valid & (F.lower(F.col("metric_id")) == F.lower(wanted))).select(*METRIC_COLUMNS)


def metrics_by_type(store: DataFrame, metric_type: str) -> DataFrame:
    """Every stored row of one metric type (exact text)."""
    return store.where(F.col("metric_type") == F.lit(metric_type)).select(*METRIC_COLUMNS)


def metrics_table_roundtrip(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Append metric rows to the table at ``table_path`` (creating it if
    absent) and read the table back."""
    table = MetricsTable(spark, table_path)
    table.append(rows.select(*METRIC_COLUMNS))
    return table.read()


def results_to_metrics_table(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """The sink job: unwrap envelopes, keep the first delivery of every
    metric id, append what the table lacks, and return the table."""
    table = MetricsTable(spark, table_path)
    table.append(decode_metric_envelopes(messages, declared_fields(messages)))
    return table.read()
