"""Trips summed up by the route row that was in force: the route's segments.

A segment is the trips of one route in one time bucket under one route row.
Sums and minima over whole segments answer the per-route metrics, so no trip has
to be joined to its route, and a hot route is split by time.  Trips before the
first route row of their bucket form a segment whose row is not known yet; it is
the latest row of an earlier bucket, found when segments are chained in time
order.  A bucket's segments thus depend on that bucket's records alone, which
lets a stream redo only the buckets that new records fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import occupancy
from fareline.operators.scan import bucket_seconds_for, time_bucket

BUCKET = "bucket"

ROUTE_ROW = "struct<ts:timestamp,seq:bigint,deleted:boolean,transport_type:string>"


def route_events(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Trips and route rows as one table (or stream); ``route`` is null for trips."""
    return trips.where(F.col("route_id").isNotNull()).select(
        "route_id", "ts", "seq", F.lit(None).cast(ROUTE_ROW).alias("route"), "capacity", "current_passengers"
    ).unionByName(
        route_log.where(F.col("route_id").isNotNull()).select(
            "route_id", "ts", "seq", F.struct("ts", "seq", "deleted", "transport_type").cast(ROUTE_ROW).alias("route"),
            F.lit(None).cast("int").alias("capacity"), F.lit(None).cast("int").alias("current_passengers"),
        )
    )


def route_segments(events: DataFrame, seconds: int | None = None) -> DataFrame:
    """Per route, time bucket and route row in force: trips, their passengers and the emptiest trip with seats.

    A route row counts as seen before any trip of equal time.
    """
    is_trip = F.col("route").isNull()
    rows = events.withColumns({BUCKET: time_bucket(F.col("ts"), seconds or bucket_seconds_for(events)), "is_trip": is_trip})
    so_far = Window.partitionBy("route_id", BUCKET).orderBy("ts", "is_trip").rowsBetween(Window.unboundedPreceding, 0)
    emptiest = F.when(F.col("capacity") > 0, F.struct(occupancy().alias("occ"), "ts", "seq", "route_id"))
    return (
        rows.withColumn("route", F.max("route").over(so_far))
        .groupBy("route_id", BUCKET, "route")
        .agg(
            F.count_if("is_trip").alias("trips"),
            F.coalesce(F.sum("current_passengers"), F.lit(0)).cast("long").alias("passengers"),
            F.min(emptiest).alias("emptiest"),
        )
    )


def matched_segments(segments: DataFrame) -> DataFrame:
    """Segments with trips whose route row in force exists and is not a delete.

    ``total_passengers`` counts all trips of the route up to the segment's end.
    """
    so_far = Window.partitionBy("route_id").orderBy(BUCKET, "route").rowsBetween(Window.unboundedPreceding, 0)
    chained = segments.withColumns(
        {"total_passengers": F.sum("passengers").over(so_far), "in_force": F.max("route").over(so_far)}
    )
    return chained.where((F.col("trips") > 0) & ~F.col("in_force.deleted")).drop("route").withColumnRenamed("in_force", "route")
