"""Detail JSON texts published beside the occupancy and route-total metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.columns import occupancy

KEEP_NULLS = {"ignoreNullFields": "false"}


def _trip_fields() -> list[Column]:
    return [
        F.col("trip_id").alias("tripId"),
        F.col("route_id").cast("string").alias("routeId"),
        F.col("origin").alias("origin"),
        F.col("destination").alias("destination"),
        F.col("transport_type").alias("transportType"),
        F.col("operator_name").alias("operatorName"),
        F.col("capacity").alias("capacity"),
        F.col("current_passengers").alias("currentPassengers"),
    ]


def trip_occupancy_detail() -> Column:
    """Trip detail with ``occupancyPercentage``: the rounded number, or the
    text ``N/A`` for a trip without seats."""
    with_seats = F.to_json(F.struct(*_trip_fields(), F.round(occupancy(), 2).alias("occupancyPercentage")), KEEP_NULLS)
    no_seats = F.to_json(F.struct(*_trip_fields(), F.lit("N/A").alias("occupancyPercentage")), KEEP_NULLS)
    return F.when(F.col("capacity") > 0, with_seats).otherwise(no_seats)


def route_total_detail(matched: Column, state: str = "route", total: str = "route_total") -> Column:
    """Route detail with ``totalPassengers``; the route's attributes only when
    a route row is in force."""
    known = F.to_json(
        F.struct(
            F.col("route_id").alias("routeID"),
            F.col(f"{state}.origin").alias("origin"),
            F.col(f"{state}.destination").alias("destination"),
            F.col(f"{state}.capacity").alias("capacity"),
            F.col(f"{state}.transport_type").alias("transportType"),
            F.col(f"{state}.operator_name").alias("operatorName"),
            F.col(total).alias("totalPassengers"),
        ),
        KEEP_NULLS,
    )
    unknown = F.to_json(F.struct(F.col(total).alias("totalPassengers")), KEEP_NULLS)
    return F.when(matched, known).otherwise(unknown)
