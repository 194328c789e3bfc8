"""``foreachBatch`` functions that turn each micro-batch into the metric rows it changed.

Both hand their rows to ``publish(rows, batch_id)``.  A batch replayed after a
failure publishes the same rows under the same id.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline.functions import rounded_occupancy
from fareline.operators.scan import time_bucket
from fareline.plans import metric_rows, metrics
from fareline.plans.segments import BUCKET, route_events, route_segments
from fareline.streaming.sinks import append_to_log, batch_folder, latest_per_key, leader_writer, read_batches, write_batch
from fareline.streaming.tree import SummaryTree

Publish = Callable[[DataFrame, int], None]

#: Metrics that publish only the first of many counts.
LEADERS = (S.PASSENGER_WITH_MOST_TRIPS, S.MOST_USED_TYPE_LAST_HOUR)


class EmissionClock:
    """The time at which a micro-batch publishes its values, in whole seconds, always later than the last."""

    def __init__(self) -> None:
        self.last = 0

    def next(self) -> F.Column:
        self.last = max(int(time.time()), self.last + 1)
        return F.timestamp_seconds(F.lit(self.last))


def _is(*metric_types: str) -> F.Column:
    return F.col("metric_type").isin(*metric_types)


def total_rows(totals: DataFrame, batch_id: int, published: F.Column) -> DataFrame:
    """Metric rows from rows of ``queries.running_totals``.

    The seats of a deleted route are withdrawn by NaN, unless nothing was published
    before; the total occupancy needs both trips and routes."""
    route = F.col("latest.route")
    share = F.when(F.col("capacity") > 0, F.lit(100.0) * F.col("total") / F.col("capacity")).otherwise(F.lit(0.0))
    value = (
        F.when(_is(S.AVERAGE_PASSENGERS_PER_TYPE), F.try_divide("total", "n"))
        .when(_is(S.TOTAL_OCCUPANCY_PERCENTAGE), share)
        .when(_is(S.OPERATOR_WITH_MAX_OCCUPANCY), F.greatest("occupancy", F.lit(0.0)))
        .when(_is(S.AVAILABLE_SEATS_PER_ROUTE) & route["deleted"], F.lit(float("nan")))
        .when(_is(S.AVAILABLE_SEATS_PER_ROUTE), F.coalesce(route["capacity"], F.lit(0)))
        .otherwise(F.col("total"))
    )
    label = F.when(_is(S.OPERATOR_WITH_MAX_OCCUPANCY) & (F.col("occupancy") > 0), F.lit("global"))
    absent = (_is(S.AVAILABLE_SEATS_PER_ROUTE) & route["deleted"] & F.lit(batch_id == 0)) | (
        _is(S.TOTAL_OCCUPANCY_PERCENTAGE) & ((F.col("n") == 0) | F.col("capacity").isNull())
    )
    return metric_rows.metric_rows(
        totals.where(~F.coalesce(absent, F.lit(False))), F.col("metric_type"), value, kind="stream", ts=published,
        seq=F.lit(batch_id), route_id="route_id", transport_type=F.coalesce("transport_type", route["transport_type"]),
        passenger_name=F.coalesce("passenger_name", label),
    )


def totals_writer(spark: SparkSession, folder: str, publish: Publish) -> Callable[[DataFrame, int], None]:
    """Publishes the updated rows of ``queries.running_totals``, and leaders when they change."""

    def rank(df: DataFrame) -> F.Column:
        return F.struct((-F.col("n")).alias("neg"), "latest.ts", "latest.seq", "passenger_name", "transport_type", "hour")

    clock = EmissionClock()
    lead = leader_writer(spark, folder, rank, keys=("metric_type",))

    def leaders(batch_id: int) -> DataFrame | None:
        return read_batches(spark, batch_folder(f"{folder}/leader", batch_id))

    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{folder}/totals", batch_id)  # the state is read once
        totals = read_batches(spark, batch_folder(f"{folder}/totals", batch_id))
        lead(totals.where(_is(*LEADERS)), batch_id)
        before, now = leaders(batch_id - 1), leaders(batch_id)
        changed = now if before is None else now.subtract(before)
        publish(total_rows(totals.where(~_is(*LEADERS)).unionByName(changed), batch_id, clock.next()), batch_id)

    return write


def time_summaries(records: DataFrame, seconds: int) -> DataFrame:
    """All that the order-dependent metrics need of each time bucket of ``queries.ordered_records``, told apart by ``part``."""
    trips, log = records.where(F.col("deleted").isNull()), records.where(F.col("deleted").isNotNull())
    bucket = time_bucket(F.col("ts"), seconds)
    parts = {
        "time": records.groupBy(bucket.alias(BUCKET)).agg(F.max("ts").alias("latest")),
        "segment": route_segments(route_events(trips, log), seconds),
        "type": metrics.type_buckets(trips, seconds),
        "low": metrics.lowest_occupancy_sums(trips).select(
            "transport_type", time_bucket(F.col("window_start"), seconds).alias(BUCKET), "low", "hour_sum"
        ),
    }
    first, *others = [df.withColumn("part", F.lit(part)) for part, df in parts.items()]
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def wider_summaries(summaries: DataFrame, n: int) -> DataFrame:
    """``time_summaries`` of buckets ``n`` times as wide.

    A route row stays in force in the buckets after its own; sums of earlier buckets
    lift the peaks of later ones, and occupancy sums those of later buckets of the same clock
    hour.  Of route rows without trips only the last of a bucket is kept.
    """
    keys = ["part", "route_id", "transport_type", BUCKET]
    rows = summaries.withColumns({"narrow": F.col(BUCKET), BUCKET: F.floor(F.col(BUCKET) / n).cast("long")})
    together = Window.partitionBy(*keys)
    in_order = together.orderBy("narrow", "route")
    before, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    same_hour = Window.partitionBy(*keys, "low.window_start").orderBy("narrow").rowsBetween(Window.unboundedPreceding, -1)
    lifted = F.col("low.occupancy_sum") + F.coalesce(F.sum("hour_sum").over(same_hour), F.lit(0.0))
    rows = rows.withColumns({
        "low": F.col("low").withField("occupancy_sum", lifted),
        "route": F.max("route").over(so_far),
        "last_route": F.max("route").over(together),
        "peak": F.col("peak") + F.coalesce(F.sum("passengers").over(before), F.lit(0)),
    })
    merged = rows.groupBy(*keys, "route").agg(
        F.max("latest").alias("latest"), F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"),
        F.min("emptiest").alias("emptiest"), F.max("peak").alias("peak"), F.min("low").alias("low"),
        F.sum("hour_sum").alias("hour_sum"), F.first("last_route").alias("last_route"),
    )
    needless = (F.col("trips") == 0) & (F.col("route") < F.col("last_route"))
    return merged.where(~F.coalesce(needless, F.lit(False))).select(*summaries.columns)


def ordered_values(summaries: DataFrame) -> DataFrame:
    """The order-dependent metrics as they stand, from the summaries of all time; ``key`` tells the values of one metric apart."""

    def part(name: str) -> DataFrame:
        return summaries.where(F.col("part") == name)

    def values(df, metric_type, value, key, route_id=F.lit(None)):
        return df.select(
            F.lit(metric_type).alias("metric_type"), key.cast("string").alias("key"), F.col(value).cast("double").alias("value"),
            route_id.cast("long").alias("route_id"), "transport_type",
        )

    segments, route_id, transport_type = part("segment"), F.col("route_id"), F.col("transport_type")
    return metric_rows.union_all([
        values(metrics.route_totals(segments), S.TOTAL_PASSENGERS_PER_ROUTE, "total_passengers", route_id, route_id),
        values(metrics.least_occupied_routes(segments), S.LEAST_OCCUPIED_ROUTE_PER_TYPE, "occupancy_percentage", transport_type, route_id),
        values(metrics.peak_per_type(part("type")), S.TYPE_WITH_MAX_PASSENGERS, "peak_passengers", transport_type),
        values(metrics.lowest_of_all(part("low")), S.LEAST_OCCUPIED_TYPE_LAST_HOUR, "occupancy_sum", F.lit("")),
    ])


def ordered_writer(spark: SparkSession, folder: str, publish: Publish) -> Callable[[DataFrame, int], None]:
    """Publishes the occupancy of each trip, and the order-dependent metrics whose value changed.

    A value that late records made invalid, such as the total of a route that no trip
    finds any more, is withdrawn by NaN."""
    tree = SummaryTree(spark, folder, time_summaries, wider_summaries)
    path, keys = f"{folder}/values", ["metric_type", "key"]
    clock = EmissionClock()

    def write(batch_df: DataFrame, batch_id: int) -> None:
        tree(batch_df, batch_id)
        current, records = tree.current(), tree.records(batch_id)  # stored, so that messages are decoded once
        if current is None:
            return
        records = batch_df if records is None else records
        changed = ordered_values(current)
        before = latest_per_key(spark, path, keys, before=batch_id)
        if before is not None:
            before = before.select(*changed.columns)
            withdrawn = before.join(changed, keys, "left_anti").withColumn("value", F.lit(float("nan")))
            changed = changed.unionByName(withdrawn).subtract(before)
        append_to_log(changed, path, batch_id, lambda: latest_per_key(spark, path, keys))
        changed = read_batches(spark, batch_folder(path, batch_id))
        of_record = {"route_id": "route_id", "transport_type": "transport_type"}
        publish(metric_rows.union_all([
            metric_rows.metric_rows(
                records.where(F.col("deleted").isNull()), S.OCCUPANCY_PERCENTAGE_PER_TRIP, rounded_occupancy(), **of_record
            ),
            metric_rows.metric_rows(
                changed, F.col("metric_type"), "value", kind="stream", ts=clock.next(), seq=F.lit(batch_id), **of_record
            ),
        ]), batch_id)

    return write
