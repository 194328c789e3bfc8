"""Streaming forms of the metrics: streaming DataFrame in, streaming DataFrame out.

Order-free metrics are Structured Streaming aggregations kept in Spark's state
store and written in ``update`` mode: each micro-batch emits the keys it
changed.  Two-level metrics (a leader over an aggregate) keep the first level
in state and merge the leader per batch, since Spark does
not run an aggregate over an aggregate in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline.functions import hour_start, occupancy, rounded_occupancy
from fareline.plans.routes import ROUTE_STATE_FIELDS

LATE_DATA_DELAY = "23 hours"


def latest_route_rows(route_stream: DataFrame) -> DataFrame:
    """Per route id, the latest row seen so far (max of the record order);
    a late older row never replaces a newer one."""
    return (
        route_stream.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.max(F.struct("ts", "seq", *ROUTE_STATE_FIELDS)).alias("latest"))
    )


def average_passengers(trip_stream: DataFrame) -> DataFrame:
    return (
        trip_stream.where(F.col("transport_type").isNotNull())
        .groupBy("transport_type")
        .agg(F.avg("current_passengers").alias("average_passengers"))
    )


def passengers_per_route_id(trip_stream: DataFrame) -> DataFrame:
    return (
        trip_stream.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.sum("current_passengers").cast("long").alias("total_passengers"))
    )


def seating_capacity(route_stream: DataFrame) -> DataFrame:
    return route_stream.where(~F.col("deleted")).agg(
        F.sum(F.coalesce("capacity", F.lit(0))).cast("long").alias("total_capacity"), F.count(F.lit(1)).alias("n")
    )


def occupancy_totals(trip_stream: DataFrame, route_stream: DataFrame) -> DataFrame:
    """One keyless aggregate over both streams, as Spark joins no two
    streaming aggregates: passengers, capacities and the count of each kind."""
    both = trip_stream.select(
        F.col("current_passengers").cast("long").alias("p"), F.lit(0).cast("long").alias("c"), F.lit(1).alias("t"), F.lit(0).alias("r")
    ).unionByName(
        route_stream.where(~F.col("deleted")).select(
            F.lit(0).cast("long").alias("p"), F.coalesce("capacity", F.lit(0)).cast("long").alias("c"), F.lit(0).alias("t"), F.lit(1).alias("r")
        )
    )
    return both.agg(F.sum("p").alias("s"), F.sum("c").alias("c"), F.sum("t").alias("n_trips"), F.sum("r").alias("n_routes"))


def passengers_and_routes(trip_stream: DataFrame, route_stream: DataFrame) -> DataFrame:
    """The passengers of all trips and the latest row of every route, in one streaming aggregate.

    The trips' row has no ``route_id`` and no ``latest``; the routes' rows have no passengers."""
    latest = F.struct("ts", "seq", "deleted", "capacity")
    rows = trip_stream.select(F.lit(None).cast("long").alias("route_id"), F.col("current_passengers").cast("long").alias("passengers"))
    rows = rows.unionByName(
        route_stream.where(F.col("route_id").isNotNull()).select("route_id", latest.alias("latest")), allowMissingColumns=True
    )
    return rows.groupBy("route_id").agg(F.sum("passengers").alias("passengers"), F.max("latest").alias("latest"))


def max_occupancy(trip_stream: DataFrame) -> DataFrame:
    part = trip_stream.where(F.col("operator_name").isNotNull() & (F.col("capacity") > 0))
    return part.agg(F.max(occupancy()).alias("m"), F.count(F.lit(1)).alias("n"))


def trips_per_passenger(trip_stream: DataFrame) -> DataFrame:
    """Trip count per passenger with the record that reached it (its last)."""
    return (
        trip_stream.where(F.col("passenger_name").isNotNull())
        .groupBy("passenger_name")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.max(F.struct("ts", "seq")).alias("reached"))
    )


def hourly_counts(trip_stream: DataFrame, with_reached: bool = False) -> DataFrame:
    """Trips per (clock hour, type); state for an hour is kept until stream
    time passes its end by 23 hours, and later trips of it may be dropped."""
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    value_cols = ["trip_count"]
    if with_reached:
        aggs.append(F.max(F.struct("ts", "seq")).alias("reached"))
        value_cols.append("reached")
    return (
        trip_stream.where(F.col("transport_type").isNotNull())
        .withWatermark("ts", LATE_DATA_DELAY)
        .groupBy(F.window("ts", "1 hour").alias("w"), "transport_type")
        .agg(*aggs)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transport_type", *value_cols)
    )


def occupancy_per_trip(trip_stream: DataFrame) -> DataFrame:
    return trip_stream.select(
        "trip_id", "route_id", "transport_type", "ts", "seq", rounded_occupancy().alias("occupancy_percentage")
    )


#: The columns that tell the totals of one metric apart, and those that are summed up.
TOTAL_KEYS = {"route_id": "bigint", "transport_type": "string", "passenger_name": "string", "hour": "timestamp"}
TOTAL_VALUES = {
    "value": "bigint", "capacity": "bigint", "occupancy": "double",
    "route": "struct<deleted:boolean,transport_type:string,capacity:int>",
}


def running_totals(trip_stream: DataFrame, route_stream: DataFrame) -> DataFrame:
    """What the eight metrics that need no record order are made of, in one streaming aggregate.

    Each row has its ``metric_type`` and key, the sum and count of its values and capacities, the
    highest occupancy, and the latest record with its route row.  Hours never expire, so late
    trips count: there are only as many as clock hours times trip types.
    """

    def part(metric_type, counts=F.lit(True), **columns):
        fitted = [columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in (TOTAL_KEYS | TOTAL_VALUES).items()]
        return F.when(counts, F.struct(F.lit(metric_type).alias("metric_type"), *fitted, "ts", "seq"))

    def each_of(records, *parts):
        """The parts that each record has; the record is decoded once for all of them."""
        return records.select(F.inline(F.array(*parts))).where(F.col("metric_type").isNotNull())

    route_id, transport_type, passenger_name = F.col("route_id"), F.col("transport_type"), F.col("passenger_name")
    passengers, one = F.col("current_passengers"), F.lit(1)
    seats = F.coalesce("capacity", F.lit(0))
    typed, offered, with_seats = transport_type.isNotNull(), ~F.col("deleted"), F.col("operator_name").isNotNull() & (F.col("capacity") > 0)
    of_trips = each_of(
        trip_stream.withColumn("clock_hour", hour_start()),
        part(S.TOTAL_PASSENGERS_FOR_ALL_TRIPS, route_id.isNotNull(), route_id=route_id, value=passengers),
        part(S.AVERAGE_PASSENGERS_PER_TYPE, typed, transport_type=transport_type, value=passengers),
        part(S.MOST_USED_TYPE_LAST_HOUR, typed, transport_type=transport_type, hour=F.col("clock_hour"), value=one),
        part(S.PASSENGER_WITH_MOST_TRIPS, passenger_name.isNotNull(), passenger_name=passenger_name, value=one),
        part(S.OPERATOR_WITH_MAX_OCCUPANCY, with_seats, occupancy=occupancy()),
        part(S.TOTAL_OCCUPANCY_PERCENTAGE, value=F.coalesce(passengers, F.lit(0))),
    )
    of_routes = each_of(
        route_stream,
        part(S.TOTAL_OCCUPANCY_PERCENTAGE, offered, capacity=seats),
        part(S.TOTAL_SEATING_CAPACITY, offered, value=seats),
        part(S.AVAILABLE_SEATS_PER_ROUTE, route_id.isNotNull(), route_id=route_id, route=F.struct("deleted", "transport_type", "capacity")),
    )
    return of_trips.unionByName(of_routes).groupBy("metric_type", *TOTAL_KEYS).agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("total"), F.count("value").alias("n"),
        F.sum("capacity").alias("capacity"), F.max("occupancy").alias("occupancy"),
        F.max(F.struct("ts", "seq", "route")).alias("latest"),
    )


def ordered_records(trip_stream: DataFrame, route_stream: DataFrame) -> DataFrame:
    """Trips and route records as one stream, for the metrics that depend on record order; ``deleted`` is null for trips."""
    columns = ["route_id", "transport_type", "ts", "seq", "capacity", "current_passengers", "deleted"]
    return trip_stream.withColumn("deleted", F.lit(None).cast("boolean")).select(*columns).unionByName(
        route_stream.withColumn("current_passengers", F.lit(None).cast("int")).select(*columns)
    )
