"""Ridership reports: who travelled when and with whom, and which routes stood still."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import occupancy
from fareline.operators.asof import asof
from fareline.operators.scan import bucket_seconds_for, running, running_max, running_min, time_bucket

DAY_SECONDS = 86_400
DIMENSIONS = ("day", "transport_type", "operator_name")


def utc_date(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(time_bucket(F.col(ts), DAY_SECONDS).cast("int"))


def ridership_report(trips: DataFrame) -> DataFrame:
    """Trips, passengers, seats, occupancy and different passengers by day, transport
    type and operator, with every subtotal and the grand total.

    ``grouped_by`` names the columns that a row is for; the others are null.  Copies of
    a trip (equal in ``seq``) count once, a null type or operator is a value like any
    other, and no trips give no rows.

    Trips are first summed up by all dimensions and the passenger's name.  The subtotals
    are built from those sums, still by name, so that a further sum counts each name once
    without gathering the names of a large group.
    """
    once = trips.select("seq", "ts", *DIMENSIONS[1:], "passenger_name", "current_passengers", "capacity").dropDuplicates(["seq"])
    by_name = once.groupBy(utc_date("ts").alias("day"), *DIMENSIONS[1:], "passenger_name").agg(
        F.count("*").alias("trip_count"), F.sum("current_passengers").alias("passengers"), F.sum("capacity").alias("seats")
    )
    subsets = [[d for i, d in enumerate(DIMENSIONS) if keep >> i & 1] for keep in range(2 ** len(DIMENSIONS))]
    sums = ("trip_count", "passengers", "seats")
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    names = by_name.groupingSets([[*subset, "passenger_name"] for subset in subsets], *DIMENSIONS, "passenger_name").agg(
        grouped_by.alias("grouped_by"), *[F.sum(c).alias(c) for c in sums]
    )
    report = names.groupBy("grouped_by", *DIMENSIONS).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums], F.count("passenger_name").alias("distinct_passengers")
    )
    share = F.coalesce(occupancy("passengers", "seats"), F.lit(0.0))
    return report.select("grouped_by", *DIMENSIONS, *sums, share.alias("occupancy_percentage"), "distinct_passengers")


def route_lifetimes(route_log: DataFrame) -> DataFrame:
    """``(route_id, valid_from, valid_to)``: the spans in which a route exists, each from its first
    row to its next delete; ``valid_to`` is null without one."""
    log = route_log.where(F.col("route_id").isNotNull()).select("route_id", "ts", "seq", "deleted")
    before = running(log, ["route_id"], ["ts", "seq"], [running_max("before", F.struct("ts", "seq", "deleted"))], exclusive=True)
    turns = before.where(F.coalesce("before.deleted", F.lit(True)) != F.col("deleted"))
    next_turn = running_min("next_turn", F.struct("ts", "seq"))
    ends = running(turns, ["route_id"], ["ts", "seq"], [next_turn], exclusive=True, descending=True)
    return ends.where(~F.col("deleted")).select("route_id", F.col("ts").alias("valid_from"), F.col("next_turn.ts").alias("valid_to"))


def route_service_gaps(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """For every route, its longest time without a trip while it existed, and its trips in that time.

    Only the time between the first and the last trip of all counts.  A gap lies between
    neighbours among a lifetime's start, its trips and its end; of equal gaps the
    earliest is given.  Copies of a trip (equal in ``seq``) count once.

    Each lifetime is divided into time buckets.  A bucket passes on its first and last
    time, its longest gap and its trips, so a busy route is not one task.
    """
    first, last = trips.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    start, end = (F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last))
    lives = route_lifetimes(route_log).withColumns(
        {"start": F.greatest("valid_from", start), "end": F.least(F.coalesce("valid_to", end), end)}
    )
    lives = lives.where(F.col("start") < F.col("end"))
    once = trips.where(F.col("route_id").isNotNull()).select("route_id", "ts", "seq").dropDuplicates(["seq"])
    log = lives.select("route_id", F.col("valid_from").alias("ts"), F.lit(0).cast("long").alias("seq"), "valid_to", "start")
    placed = asof(once, log, "route_id", ["valid_to", "start"], "life")
    served = placed.where(F.col("life").isNotNull() & (F.col("life.valid_to").isNull() | (F.col("ts") < F.col("life.valid_to"))))
    bounds = lives.select("route_id", "start", F.explode(F.array("start", "end")).alias("ts"), F.lit(0).alias("trips"))
    points = served.select("route_id", F.col("life.start").alias("start"), "ts", F.lit(1).alias("trips")).unionByName(bounds)

    def gap(since: Column, until: Column) -> Column:  # the least of these is the longest gap, the earliest on ties
        return F.struct((F.unix_micros(since) - F.unix_micros(until)).alias("length"), since.alias("start"), until.alias("end"))

    life = ["route_id", "start"]
    points = points.withColumn("bucket", time_bucket(F.col("ts"), bucket_seconds_for(trips)))
    previous = F.lag("ts").over(Window.partitionBy(*life, "bucket").orderBy("ts"))
    buckets = points.withColumn("previous", previous).groupBy(*life, "bucket").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("trips").alias("trips"),
        F.min(F.when(F.col("previous").isNotNull(), gap(F.col("previous"), F.col("ts")))).alias("inside"),
    )
    earlier = F.lag("last").over(Window.partitionBy(*life).orderBy("bucket"))
    buckets = buckets.withColumn("earlier", earlier)
    between = F.when(F.col("earlier").isNotNull(), gap(F.col("earlier"), F.col("first")))
    longest = buckets.groupBy("route_id").agg(F.min(F.least("inside", between)).alias("gap"), F.sum("trips").alias("trip_count"))
    return longest.select("route_id", F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"), "trip_count")
