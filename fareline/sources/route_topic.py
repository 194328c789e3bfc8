"""The route topic: keyed route records; a NULL value deletes the route.

A message needs a key that is integer text (the route id); any non-NULL value
must be one JSON object.  Decoded rows are the route log: ``seq`` is the
offset and ``ts`` the message time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.json_fields import INTEGER_TEXT, is_object, text_fields, whole_number

WIRE_FIELDS = ["origin", "destination", "capacity", "transportType", "operatorName"]


def _parsed(messages: DataFrame) -> DataFrame:
    key_ok = F.coalesce(F.col("key").rlike(INTEGER_TEXT), F.lit(False)) & F.trim(F.col("key")).try_cast("long").isNotNull()
    delete = F.col("value").isNull()
    ok = key_ok & (delete | F.coalesce(is_object(F.col("value")), F.lit(False)))
    return messages.withColumn("_ok", ok).withColumn("_del", delete).withColumn("_j", text_fields(F.col("value"), WIRE_FIELDS))


def decoded_routes(messages: DataFrame) -> DataFrame:
    """Typed route change records, deletes included (attributes NULL)."""
    live = ~F.col("_del")
    return _parsed(messages).where(F.col("_ok")).select(
        F.trim(F.col("key")).try_cast("long").alias("route_id"),
        F.when(live, F.col("_j.origin")).alias("origin"),
        F.when(live, F.col("_j.destination")).alias("destination"),
        F.when(live, whole_number(F.col("_j.capacity"))).alias("capacity"),
        F.when(live, F.col("_j.transportType")).alias("transport_type"),
        F.when(live, F.col("_j.operatorName")).alias("operator_name"),
        F.col("timestamp").alias("ts"),
        F.col("offset").alias("seq"),
        F.col("_del").alias("deleted"),
    )


def rejected_route_messages(messages: DataFrame) -> DataFrame:
    """Route messages with a bad key or an undecodable value, unchanged."""
    return _parsed(messages).where(~F.col("_ok")).select(
        F.lit("routes").alias("topic"), "partition", "offset", "timestamp", "key", "value"
    )


def encode_routes(route_log: DataFrame) -> DataFrame:
    """Keyed JSON route messages; a delete is a NULL value (a tombstone)."""
    body = F.struct(
        F.col("route_id").alias("id"),
        "origin",
        "destination",
        "capacity",
        F.col("transport_type").alias("transportType"),
        F.col("operator_name").alias("operatorName"),
    )
    return route_log.select(
        F.col("route_id").cast("string").alias("key"),
        F.when(~F.col("deleted"), F.to_json(body, {"ignoreNullFields": "false"})).alias("value"),
        F.col("ts").alias("timestamp"),
        "seq",
    )
