"""The thirteen transit metrics as final values: one row per key after all input.

Each function keeps the computed meaning of the metric as the streaming job
publishes it, including where that differs from its name (see the notes);
``fareline.plans.named`` has the variants that compute what the names promise.

Record order everywhere is ``(ts, seq)``.  Aggregations are plain
``groupBy().agg()`` with map-side partial aggregation, so a hot key costs one
row per task before the shuffle; "first to reach" tie-breaks are carried as
struct orderings inside ``min``/``max`` instead of sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import guarded_occupancy, hour_start, occupancy, rounded_occupancy
from fareline.operators.scan import bucket_seconds_for, running, running_sum, time_bucket
from fareline.plans.routes import latest_per_route
from fareline.plans.segments import BUCKET, matched_segments, route_events, route_segments


def total_passengers_per_route(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Per route: the passenger total up to its last trip that found the
    route, with that route row's type.  Trips before the route existed count;
    trips after the last match do not; routes never matched give no row.
    """
    return route_totals(route_segments(route_events(trips, route_log)))


def route_totals(segments: DataFrame) -> DataFrame:
    """``total_passengers_per_route`` from ``route_segments``: the last match is the
    last trip of its segment, so the running total over whole segments is the answer."""
    last = F.max(F.struct(BUCKET, "route", "total_passengers")).alias("last")
    return matched_segments(segments).groupBy("route_id").agg(last).select(
        "route_id", F.col("last.route.transport_type").alias("transport_type"), F.col("last.total_passengers").alias("total_passengers")
    )


def available_seats_per_route(route_log: DataFrame) -> DataFrame:
    """Latest capacity of every route whose latest row is not a delete;
    passengers are not subtracted."""
    return latest_per_route(route_log).where(~F.col("latest.deleted")).select(
        "route_id",
        F.col("latest.transport_type").alias("transport_type"),
        F.coalesce(F.col("latest.capacity"), F.lit(0)).alias("capacity"),
    )


def occupancy_percentage_per_trip(trips: DataFrame) -> DataFrame:
    """Occupancy of every trip record from its own capacity, rounded half up
    to two decimals, 0.0 without seats."""
    return trips.select(
        "trip_id", "route_id", "transport_type", "ts", "seq", rounded_occupancy().alias("occupancy_percentage")
    )


def total_passengers_for_all_trips(trips: DataFrame) -> DataFrame:
    """Passengers summed per route id of the trip records (the metric groups
    by the message key, which is the route), known routes or not."""
    return (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.sum("current_passengers").cast("long").alias("total_passengers"))
    )


def total_seating_capacity(route_log: DataFrame) -> DataFrame:
    """Capacity summed over every non-delete route record ever received:
    re-sends and updates add again, old capacities are never subtracted."""
    rows = route_log.where(~F.col("deleted"))
    return (
        rows.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("capacity", F.lit(0))).cast("long").alias("total_capacity"))
        .where(F.col("_n") > 0)
        .select("total_capacity")
    )


def _ratio(passengers: DataFrame, capacities: DataFrame) -> DataFrame:
    """100 * S / C from one pass over both inputs (one global aggregate)."""
    both = passengers.select(
        F.col("p").cast("long").alias("p"), F.lit(None).cast("long").alias("c"), F.lit(1).alias("is_trip")
    ).unionByName(capacities.select(F.lit(None).cast("long").alias("p"), F.col("c").cast("long").alias("c"), F.lit(0).alias("is_trip")))
    totals = both.agg(
        F.sum("p").alias("s"),
        F.sum("c").alias("c"),
        F.sum("is_trip").alias("n_trips"),
        F.count(F.lit(1)).alias("n"),
    )
    pct = F.when(F.col("c") > 0, F.lit(100.0) * F.col("s") / F.col("c")).otherwise(F.lit(0.0))
    return totals.where((F.col("n_trips") > 0) & (F.col("n") > F.col("n_trips"))).select(pct.alias("occupancy_percentage"))


def total_occupancy_percentage(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """All passengers ever over the inflated all-records capacity total, as a
    percentage; it can exceed 100.  No row until both inputs have rows."""
    return _ratio(
        trips.select(F.col("current_passengers").alias("p")),
        route_log.where(~F.col("deleted")).select(F.coalesce("capacity", F.lit(0)).alias("c")),
    )


def average_passengers_per_transport_type(trips: DataFrame) -> DataFrame:
    """Mean passengers per trip record, by the trip's own transport type."""
    return (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy("transport_type")
        .agg(F.avg("current_passengers").alias("average_passengers"))
    )


def transport_type_running_sums(trips: DataFrame) -> DataFrame:
    """Each typed trip with its type's running passenger sum (``running_passengers``)."""
    typed = trips.where(F.col("transport_type").isNotNull()).select("transport_type", "ts", "seq", "current_passengers")
    return running(
        typed,
        keys=["transport_type"],
        order=["ts", "seq"],
        aggs=[running_sum("running_passengers", F.col("current_passengers").cast("long"))],
    )


def type_buckets(trips: DataFrame, seconds: int | None = None) -> DataFrame:
    """Per trip type and time bucket: the passengers, and the peak of their running sum in the bucket."""
    bucket = time_bucket(F.col("ts"), seconds or bucket_seconds_for(trips))
    typed = trips.where(F.col("transport_type").isNotNull()).select(
        "transport_type", bucket.alias(BUCKET), "ts", "seq", F.col("current_passengers").cast("long").alias("p")
    )
    so_far = Window.partitionBy("transport_type", BUCKET).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        typed.withColumn("running", F.sum("p").over(so_far))
        .groupBy("transport_type", BUCKET)
        .agg(F.sum("p").alias("passengers"), F.max("running").alias("peak"))
    )


def peak_per_type(buckets: DataFrame) -> DataFrame:
    """The peak of each type's running passenger sum, from its ``type_buckets`` chained in time order."""
    before = Window.partitionBy("transport_type").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = F.coalesce(F.sum("passengers").over(before), F.lit(0).cast("long"))
    return (
        buckets.select("transport_type", (carry + F.col("peak")).alias("peak"))
        .groupBy("transport_type")
        .agg(F.max("peak").alias("peak_passengers"))
    )


def transport_type_with_max_passengers(trips: DataFrame) -> DataFrame:
    """For each type, the peak of its running passenger sum.  Types are not
    compared with each other: the metric keys its second stage by type."""
    return peak_per_type(type_buckets(trips))


def least_occupied_route_per_transport_type(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Per type of the matched route row, the route of the emptiest matched
    trip ever (occupancy from the trip's own capacity), earliest on ties.
    Trips without seats have no occupancy and are left out."""
    return least_occupied_routes(route_segments(route_events(trips, route_log)))


def least_occupied_routes(segments: DataFrame) -> DataFrame:
    """``least_occupied_route_per_transport_type`` from ``route_segments``."""
    return (
        matched_segments(segments)
        .where(F.col("emptiest").isNotNull() & F.col("route.transport_type").isNotNull())
        .groupBy(F.col("route.transport_type").alias("transport_type"))
        .agg(F.min("emptiest").alias("best"))
        .select("transport_type", F.col("best.route_id").alias("route_id"), F.col("best.occ").alias("occupancy_percentage"))
    )


def operator_with_max_occupancy(trips: DataFrame) -> DataFrame:
    """The highest single-trip occupancy ever, labelled ``global``: the metric
    groups by a constant, so the operator's name is lost.  Below or at zero
    the label is empty and the value 0.0, as the seeded maximum never moved."""
    part = trips.where(F.col("operator_name").isNotNull() & (F.col("capacity") > 0))
    m = part.agg(F.max(occupancy()).alias("m"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    return m.select(
        F.when(F.col("m") > 0, F.lit("global")).otherwise(F.lit("")).alias("operator_label"),
        F.when(F.col("m") > 0, F.col("m")).otherwise(F.lit(0.0)).alias("max_occupancy"),
    )


def trips_per_passenger(trips: DataFrame) -> DataFrame:
    """Trip records per passenger name (exact text)."""
    return trips.where(F.col("passenger_name").isNotNull()).groupBy("passenger_name").agg(F.count(F.lit(1)).alias("trip_count"))


def passenger_with_most_trips(trips: DataFrame) -> DataFrame:
    """The passenger with the most trip records; among equal counts the one
    whose last trip (the one that reached the count) is earliest."""
    per = (
        trips.where(F.col("passenger_name").isNotNull())
        .groupBy("passenger_name")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.max(F.struct("ts", "seq")).alias("reached"))
    )
    best = F.min(F.struct((-F.col("trip_count")).alias("neg"), "reached", "passenger_name", "trip_count")).alias("best")
    return per.agg(best).where(F.col("best").isNotNull()).select("best.passenger_name", "best.trip_count")


def hourly_trips_by_type(trips: DataFrame) -> DataFrame:
    """Trips per trip transport type per epoch-aligned UTC clock hour."""
    w = F.window("ts", "1 hour")
    return (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy(w.alias("w"), "transport_type")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transport_type", "trip_count")
    )


def hourly_occupancy_by_type(trips: DataFrame) -> DataFrame:
    """Sum of trip occupancy percentages (0.0 without seats) and trip count
    per trip transport type per clock hour."""
    w = F.window("ts", "1 hour")
    return (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy(w.alias("w"), "transport_type")
        .agg(F.sum(guarded_occupancy()).alias("occupancy_sum"), F.count(F.lit(1)).alias("trip_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transport_type",
            "occupancy_sum",
            "trip_count",
        )
    )


def _hourly_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("transport_type").isNotNull())
        .groupBy(hour_start().alias("window_start"), "transport_type")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.max(F.struct("ts", "seq")).alias("reached"))
    )


def most_used_transport_type_last_hour(trips: DataFrame) -> DataFrame:
    """The highest trip count of any (type, clock hour) over the whole input
    (the metric never expires old hours); ties go to the pair that reached
    the count first, which is the pair whose last trip is earliest."""
    best = F.min(F.struct((-F.col("trip_count")).alias("neg"), "reached", "transport_type", "window_start", "trip_count"))
    return (
        _hourly_counts(trips)
        .agg(best.alias("best"))
        .where(F.col("best").isNotNull())
        .select("best.transport_type", "best.window_start", "best.trip_count")
    )


def hourly_occupancy_running_sums(trips: DataFrame) -> DataFrame:
    """Each typed trip with the running occupancy sum of its (type, hour)."""
    typed = (
        trips.where(F.col("transport_type").isNotNull())
        .select("transport_type", "ts", "seq", "capacity", "current_passengers")
        .withColumn("window_start", hour_start())
    )
    total = running_sum("occupancy_sum", guarded_occupancy())
    return running(typed, keys=["transport_type", "window_start"], order=["ts", "seq"], aggs=[total])


def lowest_occupancy_sums(trips: DataFrame) -> DataFrame:
    """Per trip type and clock hour, the lowest running occupancy sum, the first trip that reached it, and the whole sum."""
    low = F.min(F.struct("occupancy_sum", "ts", "seq", "transport_type", "window_start")).alias("low")
    return hourly_occupancy_running_sums(trips).groupBy("transport_type", "window_start").agg(
        low, F.sum(guarded_occupancy()).alias("hour_sum")
    )


def chained_lows(pieces: DataFrame) -> DataFrame:
    """``lowest_occupancy_sums`` taken over pieces of hours, ordered by ``bucket``: the sums of
    earlier pieces lift the lows of later ones of the same hour."""
    before = Window.partitionBy("transport_type", "window_start").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    lifted = F.col("low.occupancy_sum") + F.coalesce(F.sum("hour_sum").over(before), F.lit(0.0))
    return pieces.withColumn("low", F.col("low").withField("occupancy_sum", lifted))


def lowest_of_all(lows: DataFrame) -> DataFrame:
    """The lowest of ``lowest_occupancy_sums``, earliest on ties; no row without input."""
    return (
        lows.agg(F.min("low").alias("best"))
        .where(F.col("best").isNotNull())
        .select("best.transport_type", "best.window_start", "best.occupancy_sum")
    )


def least_occupied_transport_type_last_hour(trips: DataFrame) -> DataFrame:
    """The lowest running occupancy sum reached by any (type, clock hour) at
    any step, earliest on ties.  Percentages are added, not averaged."""
    return lowest_of_all(lowest_occupancy_sums(trips))


def max_occupancy_per_operator(trips: DataFrame) -> DataFrame:
    """Highest single-trip occupancy of each operator (trips with seats only)."""
    return (
        trips.where(F.col("operator_name").isNotNull() & (F.col("capacity") > 0))
        .groupBy("operator_name")
        .agg(F.max(occupancy()).alias("max_occupancy"))
    )
