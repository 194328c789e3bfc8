"""Per-record histories: after every triggering record, the metric's value so far.

The streaming job emits one result row per input record, so its stored table
is a history of running values.  These plans rebuild that history in batch.
Every running value is a ``scan.running`` aggregate, so neither a hot key nor
a keyless ("global") running value sends all rows to one task; leaders
(arg-max, arg-min) are running max/min of a struct whose leading fields rank
and whose trailing fields are the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import guarded_occupancy, hour_start, occupancy
from fareline.operators.scan import (
    MANY_KEYS_BUCKET_SECONDS, bucket_seconds_for, running, running_max, running_min, running_peak, running_sum,
)
from fareline.plans.routes import matched, trips_with_route_state

ORDER = ["ts", "seq"]
# Second-stage scans order identical copies by their first-stage step or count, so
# a copy never sees the value of a copy that comes after it.
STEP_ORDER = ["ts", "seq", "step"]
HOUR_SECONDS = 3600


def _neg_order():
    """Later records rank lower: lets a running max prefer the earliest record on ties."""
    return [(-F.unix_micros("ts")).alias("neg_ts"), (-F.col("seq")).alias("neg_seq")]


def total_passengers_per_route_history(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """After every matched trip, its route's running passenger total (all
    trips of the id so far, matched or not) with the matched row's type."""
    st = trips_with_route_state(trips, route_log, with_total=True, trip_columns=[], route_fields=["transport_type"])
    return st.where(matched()).select(
        "route_id",
        F.col("route.transport_type").alias("transport_type"),
        "ts",
        "seq",
        F.col("route_total").alias("total_passengers"),
    )


def per_route(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Every trip with a route id: its route's running total, whether a route
    row is in force (``matched``) and that row's type.  Where it has a type and
    the trip has seats (``ranked``), ``best`` is the emptiest such trip so far."""
    st = trips_with_route_state(
        trips, route_log, with_total=True, trip_columns=["capacity", "current_passengers"], route_fields=["transport_type"]
    )
    rows = st.select(
        "route_id", "ts", "seq", "route_total", "capacity", "current_passengers", matched().alias("matched"),
        F.when(matched(), F.col("route.transport_type")).alias("transport_type"),
    )
    ranked = (F.col("capacity") > 0) & F.col("transport_type").isNotNull()
    best = F.when(ranked, F.struct(occupancy().alias("occ"), "ts", "seq", "route_id"))
    width = bucket_seconds_for(trips, HOUR_SECONDS)  # there are far fewer hours of types than trips
    return running(rows, ["transport_type"], ORDER, [running_min("best", best)], bucket_seconds=width).withColumn("ranked", ranked)


def total_passengers_for_all_trips_history(trips: DataFrame) -> DataFrame:
    """After every trip with a route id, the running passenger total of that id."""
    keyed = trips.where(F.col("route_id").isNotNull()).select("route_id", "ts", "seq", "current_passengers")
    run = running(keyed, ["route_id"], ORDER, [running_sum("total_passengers", F.col("current_passengers").cast("long"))])
    return run.select("route_id", "ts", "seq", "total_passengers")


def total_seating_capacity_history(route_log: DataFrame) -> DataFrame:
    """After every non-delete route record, capacity summed over all such records so far."""
    rows = route_log.where(~F.col("deleted")).select("ts", "seq", "capacity")
    run = running(rows, [], ORDER, [running_sum("total_capacity", F.coalesce("capacity", F.lit(0)).cast("long"))])
    return run.select("seq", "ts", "total_capacity")


def has_operator_and_seats() -> Column:
    """True for the trips that the highest occupancy is taken over."""
    return F.col("is_trip") & F.col("has_operator") & (F.col("capacity") > 0)


def over_all_records(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Every trip and non-delete route record (route first at equal time) with
    passengers, seats and records of both kinds so far, and the highest occupancy."""
    of_record = ["ts", "seq", "route_id", "transport_type", "capacity", F.col("operator_name").isNotNull().alias("has_operator")]
    merged = trips.select(F.lit(True).alias("is_trip"), *of_record, "current_passengers").unionByName(
        route_log.where(~F.col("deleted")).select(F.lit(False).alias("is_trip"), *of_record, F.lit(0).alias("current_passengers"))
    )
    is_trip, seats = F.col("is_trip"), F.when(~F.col("is_trip"), F.coalesce("capacity", F.lit(0))).otherwise(0).cast("long")
    run = running(
        merged,
        [],
        ["ts", "is_trip", "seq"],
        [
            running_sum("total_passengers", F.col("current_passengers").cast("long")),
            running_sum("total_capacity", seats),
            running_sum("n_trips", is_trip.cast("long")),
            running_sum("n_routes", (~is_trip).cast("long")),
            running_max("max_occupancy", F.when(has_operator_and_seats(), occupancy())),
        ],
    )
    return run.withColumns({"kind": F.when(is_trip, "trip").otherwise("route"), "seats": seats})


def share_of_seats() -> Column:
    """Passengers so far over capacity records so far, as a percentage."""
    filled = F.lit(100.0) * F.col("total_passengers") / F.col("total_capacity")
    return F.when(F.col("total_capacity") > 0, filled).otherwise(F.lit(0.0))


def total_occupancy_percentage_history(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """After every trip or non-delete route record, the share of seats filled,
    from the first point where both kinds have been seen."""
    run = over_all_records(trips, route_log)
    return run.where((F.col("n_trips") > 0) & (F.col("n_routes") > 0)).select(
        "kind", "ts", "seq", share_of_seats().alias("occupancy_percentage")
    )


def average_passengers_history(trips: DataFrame) -> DataFrame:
    """After every typed trip, the running mean passengers of its type."""
    typed = trips.where(F.col("transport_type").isNotNull()).select("transport_type", "ts", "seq", "current_passengers")
    run = running(
        typed,
        ["transport_type"],
        ORDER,
        [running_sum("_s", F.col("current_passengers").cast("long")), running_sum("_n", F.lit(1).cast("long"))],
    )
    return run.select("transport_type", "ts", "seq", (F.col("_s") / F.col("_n")).alias("average_passengers"))


def per_transport_type(trips: DataFrame) -> DataFrame:
    """Every typed trip with its type's running passenger sum, the peak of that
    sum so far, and the number of trips so far as ``step``."""
    typed = trips.where(F.col("transport_type").isNotNull()).select("transport_type", "ts", "seq", "current_passengers")
    return running(
        typed,
        ["transport_type"],
        ORDER,
        [
            running_sum("running_passengers", F.col("current_passengers").cast("long")),
            running_sum("step", F.lit(1).cast("long")),
            running_peak("peak_passengers", F.col("current_passengers")),
        ],
    )


def transport_type_running_passengers(trips: DataFrame) -> DataFrame:
    """After every typed trip, the type's running passenger sum and its peak so far."""
    return per_transport_type(trips).select("transport_type", "ts", "seq", "running_passengers", "peak_passengers")


def least_occupied_route_history(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """After every matched trip with seats and a typed route row, the
    emptiest such trip so far of that route type (earliest on ties)."""
    st = trips_with_route_state(
        trips, route_log, trip_columns=["capacity", "current_passengers"], route_fields=["transport_type"]
    )
    part = st.where(matched() & (F.col("capacity") > 0) & F.col("route.transport_type").isNotNull()).select(
        F.col("route.transport_type").alias("transport_type"), "ts", "seq", "route_id", occupancy().alias("occ")
    )
    best = F.struct("occ", "ts", "seq", "route_id")
    run = running(part, ["transport_type"], ORDER, [running_min("best", best)])
    return run.select(
        "transport_type",
        "ts",
        "seq",
        F.col("best.route_id").alias("route_id"),
        F.col("best.occ").alias("occupancy_percentage"),
    )


def max_occupancy_history(trips: DataFrame) -> DataFrame:
    """After every trip with an operator and seats, the highest occupancy so
    far, labelled ``global`` once it exceeds zero (empty and 0.0 before)."""
    part = trips.where(F.col("operator_name").isNotNull() & (F.col("capacity") > 0)).select(
        "ts", "seq", "capacity", "current_passengers"
    )
    run = running(part, [], ORDER, [running_max("m", occupancy())])
    return run.select(
        "ts",
        "seq",
        F.when(F.col("m") > 0, F.lit("global")).otherwise(F.lit("")).alias("operator_label"),
        F.when(F.col("m") > 0, F.col("m")).otherwise(F.lit(0.0)).alias("max_occupancy"),
    )


def passenger_leader_history(trips: DataFrame) -> DataFrame:
    """After every named trip, the passenger with the most trips so far; a
    leader changes only when another passenger strictly passes it.

    Stage one is each passenger's running count; stage two a keyless running
    max of (count, earliest record first, name).
    """
    named_trips = trips.where(F.col("passenger_name").isNotNull()).select("passenger_name", "ts", "seq")
    width = bucket_seconds_for(trips, MANY_KEYS_BUCKET_SECONDS)
    counts = running(named_trips, ["passenger_name"], ORDER, [running_sum("n", F.lit(1).cast("long"))], bucket_seconds=width)
    lead = F.struct(F.col("n"), *_neg_order(), F.col("passenger_name"))
    run = running(counts, [], [*ORDER, "n"], [running_max("leader", lead)], sum_first=False)
    return run.select("ts", "seq", F.col("leader.passenger_name").alias("passenger_name"), F.col("leader.n").alias("trip_count"))


def per_type_and_hour(trips: DataFrame) -> DataFrame:
    """Every typed trip with the (type, clock hour) that has had the most trips
    so far (``leader``) and the one that has had the lowest running occupancy
    sum (``low``); ties go to the pair that got there first."""
    typed = trips.where(F.col("transport_type").isNotNull()).select(
        "transport_type", "ts", "seq", "capacity", "current_passengers", hour_start().alias("window_start")
    ).where(F.col("window_start").isNotNull())
    sums = running(
        typed,
        ["transport_type", "window_start"],
        ORDER,
        [running_sum("step", F.lit(1).cast("long")), running_sum("occupancy_sum", guarded_occupancy())],
    )
    lead = F.struct(F.col("step").alias("n"), *_neg_order(), F.col("transport_type"), F.col("window_start"))
    low = F.struct("occupancy_sum", "ts", "seq", "transport_type", "window_start")
    return running(sums, [], STEP_ORDER, [running_max("leader", lead), running_min("low", low)], sum_first=False)


def hourly_type_leader_history(trips: DataFrame) -> DataFrame:
    """After every typed trip, the busiest (type, clock hour) so far and its
    count; ties go to the pair that reached the count first."""
    return per_type_and_hour(trips).select(
        "ts", "seq", "leader.transport_type", "leader.window_start", F.col("leader.n").alias("trip_count")
    )


def hourly_least_occupied_history(trips: DataFrame) -> DataFrame:
    """After every typed trip, the lowest running occupancy sum reached so far
    by any (type, clock hour), earliest on ties."""
    return per_type_and_hour(trips).select("ts", "seq", "low.transport_type", "low.window_start", "low.occupancy_sum")
