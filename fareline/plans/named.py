"""Metrics computed as their names promise.

The published metrics keep some accidental meanings (a per-route sum named
"for all trips", capacity summed over re-sends, a maximum per type that picks
no winner, a lost operator name, "last hour" that never expires).  These
variants answer the named questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import guarded_occupancy, hour_start, occupancy
from fareline.plans.metrics import _ratio, transport_type_running_sums
from fareline.plans.routes import current_routes


def grand_total_passengers(trips: DataFrame) -> DataFrame:
    """One grand total of passengers over every trip record."""
    return (
        trips.agg(F.count(F.lit(1)).alias("_n"), F.sum("current_passengers").cast("long").alias("total_passengers"))
        .where(F.col("_n") > 0)
        .select("total_passengers")
    )


def current_seating_capacity(route_log: DataFrame) -> DataFrame:
    """Capacity summed over the current routes, each counted once."""
    cur = current_routes(route_log)
    return (
        cur.agg(F.count(F.lit(1)).alias("_n"), F.sum("capacity").cast("long").alias("total_capacity"))
        .where(F.col("_n") > 0)
        .select("total_capacity")
    )


def current_occupancy_percentage(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """All passengers ever as a percentage of the current routes' capacity."""
    return _ratio(
        trips.select(F.col("current_passengers").alias("p")),
        current_routes(route_log).select(F.col("capacity").alias("c")),
    )


def top_transport_type_by_passengers(trips: DataFrame) -> DataFrame:
    """The one transport type with the most passengers; on ties, the type
    whose running total first reached that value."""
    run = transport_type_running_sums(trips)
    totals = run.groupBy("transport_type").agg(F.sum("current_passengers").cast("long").alias("total_passengers"))
    reached = (
        run.join(totals, "transport_type")
        .where(F.col("running_passengers") == F.col("total_passengers"))
        .groupBy("transport_type", "total_passengers")
        .agg(F.min(F.struct("ts", "seq")).alias("reached"))
    )
    best = F.min(F.struct((-F.col("total_passengers")).alias("neg"), "reached", "transport_type", "total_passengers"))
    return reached.agg(best.alias("best")).where(F.col("best").isNotNull()).select("best.transport_type", "best.total_passengers")


def max_occupancy_operator_named(trips: DataFrame) -> DataFrame:
    """The operator of the single most occupied trip, with that occupancy;
    earliest trip on ties."""
    part = trips.where(F.col("operator_name").isNotNull() & (F.col("capacity") > 0))
    best = F.min(F.struct((-occupancy()).alias("neg"), "ts", "seq", "operator_name", occupancy().alias("occ")))
    return part.agg(best.alias("best")).where(F.col("best").isNotNull()).select(
        "best.operator_name", F.col("best.occ").alias("max_occupancy")
    )


def hourly_top_transport_type(trips: DataFrame) -> DataFrame:
    """For every clock hour, the type with the most trips in it; on ties the
    type whose count reached that number first.  The latest hour answers
    "last hour"."""
    per = (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy(hour_start().alias("window_start"), "transport_type")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.max(F.struct("ts", "seq")).alias("reached"))
    )
    best = F.min(F.struct((-F.col("trip_count")).alias("neg"), "reached", "transport_type", "trip_count"))
    return per.groupBy("window_start").agg(best.alias("best")).select(
        "window_start", "best.transport_type", "best.trip_count"
    )


def hourly_least_occupied_type_by_mean(trips: DataFrame) -> DataFrame:
    """For every clock hour, the type with the lowest mean trip occupancy
    (0.0 without seats); on ties the type whose first trip in the hour is
    earliest."""
    per = (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy(hour_start().alias("window_start"), "transport_type")
        .agg(F.avg(guarded_occupancy()).alias("mean_occupancy"), F.min(F.struct("ts", "seq")).alias("first"))
    )
    best = F.min(F.struct("mean_occupancy", "first", "transport_type"))
    return per.groupBy("window_start").agg(best.alias("best")).select(
        "window_start", "best.transport_type", "best.mean_occupancy"
    )
