"""Demand against supply: how full the routes and operators run.

These reports read the same inputs as the metrics; they answer the planning
questions the metrics leave open (which route-hours run over their seats,
which operators run emptiest) and keep every dimension the metrics discard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import hour_start, occupancy
from fareline.operators.asof import asof
from fareline.operators.scan import running, running_max, running_min
from fareline.plans.routes import matched, route_capacity, trips_with_route_state


def route_load_factor_by_hour(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Per (route, UTC clock hour) of matched trips: trips, passengers, the
    seats offered by the route version in force at each trip (its capacity,
    summed), and passengers over seats (NULL when no seats are offered)."""
    st = trips_with_route_state(trips, route_log, trip_columns=["current_passengers"], route_fields=["capacity"])
    per = (
        st.where(matched())
        .groupBy("route_id", hour_start().alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("current_passengers").cast("long").alias("passengers"),
            F.sum(route_capacity()).cast("long").alias("seats_offered"),
        )
    )
    factor = F.when(F.col("seats_offered") > 0, F.col("passengers") / F.col("seats_offered"))
    return per.withColumn("load_factor", factor)


def operator_summary(trips: DataFrame) -> DataFrame:
    """Per operator (exact text, trips without one left out): trip records,
    passengers, mean and highest occupancy over trips with seats, and trips
    carrying more passengers than seats."""
    occ = occupancy()
    return (
        trips.where(F.col("operator_name").isNotNull())
        .groupBy("operator_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("current_passengers").cast("long").alias("passengers"),
            F.avg(occ).alias("mean_occupancy"),
            F.max(occ).alias("max_occupancy"),
            F.sum(F.when(F.col("current_passengers") > F.col("capacity"), 1).otherwise(0)).cast("long").alias("overfull_trips"),
        )
    )


def origin_destination_demand(trips: DataFrame) -> DataFrame:
    """Per (origin, destination) that trips carry, direction and exact text
    mattering: trip records, passengers, seats, and the number of different routes.
    Trips without an origin or a destination are left out."""
    placed = trips.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return placed.groupBy("origin", "destination").agg(
        F.count("*").alias("trip_count"),
        F.sum("current_passengers").cast("long").alias("passengers"),
        F.sum("capacity").cast("long").alias("seats"),
        F.count_distinct("route_id").alias("route_count"),
    )


def capacity_intervals(route_log: DataFrame) -> DataFrame:
    """``(route_id, capacity, valid_from, valid_to)``: the longest spans in which a route
    has one capacity (0 if missing); ``valid_to`` is null for the last one.

    Of rows at the same time only the last counts.  Re-sends and changes of other
    attributes do not end a span, a delete does.
    """
    state = F.max(F.struct("seq", "deleted", F.coalesce("capacity", F.lit(0)).alias("capacity"))).alias("row")
    rows = route_log.where(F.col("route_id").isNotNull()).groupBy("route_id", "ts").agg(state)
    seats = F.when(~F.col("row.deleted"), F.col("row.capacity"))  # null while the route is deleted
    rows = rows.select("route_id", "ts", seats.alias("capacity"))
    before = running(rows, ["route_id"], ["ts"], [running_max("before", F.struct("ts", "capacity"))], exclusive=True)
    changes = before.where(F.col("before").isNull() | ~F.col("before.capacity").eqNullSafe(F.col("capacity")))
    ends = running(changes, ["route_id"], ["ts"], [running_min("valid_to", F.col("ts"))], exclusive=True, descending=True)
    return ends.where(F.col("capacity").isNotNull()).select("route_id", "capacity", F.col("ts").alias("valid_from"), "valid_to")


def route_capacity_history(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Seats offered against demand: each span of one capacity with the trips of every
    clock hour in it.  An hour in which the capacity changes is divided; a span without
    trips has one row with zeros.  Trips outside all spans are left out."""
    spans = capacity_intervals(route_log)
    starts = spans.select("route_id", F.col("valid_from").alias("ts"), F.lit(0).cast("long").alias("seq"), "valid_to")
    placed = asof(trips.select("route_id", "ts", "seq", "current_passengers"), starts, "route_id", ["valid_to"], "span")
    inside = placed.where(F.col("span.valid_to").isNull() | (F.col("ts") < F.col("span.valid_to")))
    hours = inside.where(F.col("span").isNotNull()).groupBy("route_id", F.col("span.ts").alias("valid_from"), hour_start().alias("window_start")).agg(
        F.count("*").alias("trip_count"), F.sum("current_passengers").cast("long").alias("passengers")
    )
    return spans.join(hours, ["route_id", "valid_from"], "left").select(
        "route_id", "capacity", "valid_from", "valid_to", "window_start",
        F.coalesce("trip_count", F.lit(0).cast("long")).alias("trip_count"),
        F.coalesce("passengers", F.lit(0).cast("long")).alias("passengers"),
        (F.coalesce("trip_count", F.lit(0).cast("long")) * F.col("capacity")).alias("seats_offered"),
    )
