"""The trip topic: decode trip messages into typed trips, and publish trips.

A message is accepted when its value is one JSON object; fields bind by exact
name to the fixed trip schema; numbers may arrive as text.  Rejected messages
are kept, with their place in the topic, instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.json_fields import integer_id, is_object, text_fields, whole_number
from fareline.sources.kafka import topic_position

WIRE_FIELDS = [
    "tripId",
    "routeId",
    "route_id",
    "origin",
    "destination",
    "transportType",
    "operatorName",
    "capacity",
    "currentPassengers",
    "passengerName",
]

DECODED_COLUMNS = [
    "trip_id",
    "route_id",
    "origin",
    "destination",
    "transport_type",
    "operator_name",
    "capacity",
    "current_passengers",
    "passenger_name",
    "ts",
    "partition",
    "offset",
]


def _parsed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_ok", F.coalesce(is_object(F.col("value")), F.lit(False))).withColumn(
        "_j", text_fields(F.col("value"), WIRE_FIELDS)
    )


def decoded_trips(messages: DataFrame) -> DataFrame:
    """Typed trips from accepted messages, one row per message (redelivered
    copies included); ``ts`` is the message time.  The message key is not used."""
    j = "_j."
    return _parsed(messages).where(F.col("_ok")).select(
        F.col(j + "tripId").alias("trip_id"),
        integer_id(F.col(j + "routeId")).alias("route_id"),
        F.col(j + "origin").alias("origin"),
        F.col(j + "destination").alias("destination"),
        F.col(j + "transportType").alias("transport_type"),
        F.col(j + "operatorName").alias("operator_name"),
        whole_number(F.col(j + "capacity")).alias("capacity"),
        whole_number(F.col(j + "currentPassengers")).alias("current_passengers"),
        F.col(j + "passengerName").alias("passenger_name"),
        F.col("timestamp").alias("ts"),
        "partition",
        "offset",
    )


def rejected_trip_messages(messages: DataFrame) -> DataFrame:
    """Trip messages whose value is not one JSON object, unchanged."""
    return _parsed(messages).where(~F.col("_ok")).select(
        F.lit("trips").alias("topic"), "partition", "offset", "timestamp", "key", "value"
    )


def as_trip_records(decoded: DataFrame) -> DataFrame:
    """Decoded trips in the trip-record layout: ``seq`` orders a partition's
    messages and separates partitions (partition in the high bits)."""
    return decoded.select(*[c for c in DECODED_COLUMNS if c not in ("partition", "offset")], topic_position().alias("seq"))


def encode_trips(trips: DataFrame) -> DataFrame:
    """Keyed JSON trip messages: key is the route id as text; every field is
    written, NULLs as JSON null; text is escaped by the JSON writer."""
    body = F.struct(
        F.col("trip_id").alias("tripId"),
        F.col("route_id").cast("string").alias("routeId"),
        F.col("origin").alias("origin"),
        F.col("destination").alias("destination"),
        F.col("transport_type").alias("transportType"),
        F.col("operator_name").alias("operatorName"),
        F.col("capacity").alias("capacity"),
        F.col("current_passengers").alias("currentPassengers"),
        F.col("passenger_name").alias("passengerName"),
    )
    return trips.select(
        F.col("route_id").cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
        F.col("ts").alias("timestamp"),
        "seq",
    )


def raw_trip_fields(messages: DataFrame) -> DataFrame:
    """Route id, transport type and occupancy read straight from raw trip
    JSON.  Not an object: NULL, NULL, 0.0.  ``route_id`` prefers the
    ``route_id`` field, then ``routeId``, as text; occupancy is
    ``p / c * 100`` from the integer values of currentPassengers and capacity
    (numeric text parsed, fractions truncated, other text 0), 0.0 when either
    is absent or NULL or when c is 0."""
    j = _parsed(messages)
    p_text, c_text = F.col("_j.currentPassengers"), F.col("_j.capacity")
    p, c = whole_number(p_text), whole_number(c_text)
    occ = (
        F.when(~F.col("_ok") | p_text.isNull() | c_text.isNull() | (c == 0), F.lit(0.0))
        .otherwise(p.cast("double") / c * F.lit(100.0))
    )
    route = F.when(F.col("_ok"), F.coalesce(F.col("_j.route_id"), F.col("_j.routeId")))
    return j.select(
        "partition",
        "offset",
        route.alias("route_id"),
        F.when(F.col("_ok"), F.col("_j.transportType")).alias("transport_type"),
        occ.alias("occupancy"),
    )
