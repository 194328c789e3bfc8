"""The warehouse load: trip and route messages become one trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.asof import asof
from fareline.plans.ridership import utc_date
from fareline.sources.json_fields import text_value
from fareline.sources.route_topic import decoded_routes, rejected_route_messages
from fareline.sources.trip_topic import decoded_trips, rejected_trip_messages
from fareline.streaming.sinks import read_batches

ROUTE_FIELDS = ["origin", "destination", "transport_type", "operator_name", "capacity"]
TRIP_FACT = (
    "trip_id string, route_id bigint, ts timestamp, trip_date date, route_known boolean, origin string, destination string, "
    "transport_type string, operator_name string, capacity int, passengers int, passenger_name string"
)
REJECTED = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def trip_facts(trip_messages: DataFrame, route_messages: DataFrame) -> DataFrame:
    """Each trip once, from its earliest message, with its route as it then stood.

    ``route_known`` tells whether the route existed; if not, the trip's own attributes are kept."""
    named = trip_messages.where(has_text_id())
    values = [c for c in decoded_trips(named).columns if c not in ("trip_id", "ts", "partition", "offset")]
    first = F.min(F.struct("ts", "partition", "offset", *values)).alias("m")
    trips = decoded_trips(named).groupBy("trip_id").agg(first).select("trip_id", "m.ts", F.lit(0).alias("seq"), *[f"m.{c}" for c in values])
    # messages of equal time are ordered by offset, then partition
    position = F.shiftleft("offset", 16) + F.col("partition")
    log = decoded_routes(route_messages.withColumn("offset", position))
    found = asof(trips, log, "route_id", ["deleted", *ROUTE_FIELDS], "route")
    placeless = trips.where(F.col("route_id").isNull())
    rows = found.unionByName(placeless, allowMissingColumns=True)
    known = F.coalesce(~F.col("route.deleted"), F.lit(False))
    return rows.select(
        "trip_id", "route_id", "ts", utc_date("ts").alias("trip_date"), known.alias("route_known"),
        *[F.when(known, F.col(f"route.{c}")).otherwise(F.col(c)).alias(c) for c in ROUTE_FIELDS],
        F.col("current_passengers").alias("passengers"), "passenger_name",
    )


def has_text_id() -> F.Column:
    """True for a trip message whose ``tripId`` is a text."""
    return text_value(F.from_json("value", "tripId variant")["tripId"]).isNotNull()


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored, empty = read_batches(spark, path), spark.createDataFrame([], schema)
    return empty if stored is None else stored.select(*empty.columns)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, schema: str, keys: list[str], part: str) -> DataFrame:
    """Add the rows whose ``keys`` the table lacks, in a folder for each ``part``, and return the table.

    A load that was cut short may be repeated: what it had added is not added again."""
    missing = rows.join(_stored(spark, path, schema).select(*keys), keys, "left_anti")
    missing.hint("rebalance", part).write.partitionBy(part).mode("append").parquet(path)
    return _stored(spark, path, schema)


def load_trip_facts(spark: SparkSession, trip_messages: DataFrame, route_messages: DataFrame, folder: str) -> DataFrame:
    """Load both topics into the trip table ``folder``/trips, divided by ``trip_date``, and return the table.

    A trip that the table holds keeps its row, so messages may be loaded again.  Messages
    that are not one JSON object, trips without a text id and routes without an integer
    key go to ``folder``/rejected, each once."""
    nameless = trip_messages.where(~F.coalesce(has_text_id(), F.lit(False))).select(
        F.lit("trips").alias("topic"), "partition", "offset", "timestamp", "key", "value"
    )
    rejected = rejected_trip_messages(trip_messages).unionByName(nameless).unionByName(rejected_route_messages(route_messages))
    place = ["topic", "partition", "offset"]
    append_missing(spark, rejected.dropDuplicates(place), f"{folder}/rejected", REJECTED, place, "topic")
    facts = trip_facts(trip_messages, route_messages)
    return append_missing(spark, facts, f"{folder}/trips", TRIP_FACT, ["trip_id"], "trip_date")
