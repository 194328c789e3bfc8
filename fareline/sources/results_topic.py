"""The results topic: self-describing metric envelopes mixed with raw values.

An envelope is ``{"schema": {...}, "payload": {...}}``, the layout a JSON
table sink uses to create and widen its table.  Decoding keeps only messages
whose payload carries a text id and type, a numeric value and a
``yyyy-MM-dd HH:mm:ss`` (UTC) time; everything else on the topic is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.json_fields import is_object, text_value

# Declared envelope fields and their sink types, in payload order.
ENVELOPE_FIELDS = [
    ("metricid", "string"),
    ("metrictype", "string"),
    ("value", "double"),
    ("timestamp", "string"),
    ("routeid", "int32"),
    ("transporttype", "string"),
    ("operatorname", "string"),
    ("passengername", "string"),
]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

PAYLOAD = T.StructType(
    [
        T.StructField("metricid", T.VariantType()),
        T.StructField("metrictype", T.VariantType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("routeid", T.LongType()),
        T.StructField("transporttype", T.StringType()),
        T.StructField("operatorname", T.StringType()),
        T.StructField("passengername", T.StringType()),
    ]
)

#: Spark types of the types that envelopes declare; any other is kept as text.
DECLARED_TYPES = {
    "boolean": "boolean", "int8": "int", "int16": "int", "int32": "int", "int64": "bigint", "float": "double", "double": "double",
}
#: Number types from narrow to wide.
NUMBERS = ["int", "bigint", "double"]
#: Fields beyond the base ones that every metrics table has.
KNOWN_EXTRA = {"unit": "string"}


def widest(types: set[str]) -> str:
    """The narrowest type that holds values of all the given ones: text, unless they are equal or all numbers."""
    if len(types) == 1:
        return next(iter(types))
    return max(types, key=NUMBERS.index) if types <= set(NUMBERS) else "string"


def declared_fields(messages: DataFrame) -> dict[str, str]:
    """Fields beyond the base ones that the envelopes' schemas declare, each with the
    Spark type that holds all its declared types."""
    declared = F.from_json("value", "schema struct<fields:array<struct<field:string,type:string>>>")["schema"]["fields"]
    rows = (
        messages.select(F.explode(declared).alias("f"))
        .where(F.col("f.field").isNotNull() & ~F.col("f.field").isin([name for name, _ in ENVELOPE_FIELDS]))
        .groupBy("f.field").agg(F.collect_set("f.type").alias("types"))
    )
    return KNOWN_EXTRA | {r["field"]: widest({DECLARED_TYPES.get(t, "string") for t in r["types"] or [""]}) for r in rows.collect()}


def _schema_literal():
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(t).alias("type")) for f, t in ENVELOPE_FIELDS])
    return F.struct(
        F.lit("struct").alias("type"), F.lit(False).alias("optional"), F.lit("Metrics").alias("name"), fields.alias("fields")
    )


def utc_text(ts) -> F.Column:
    """A timestamp printed as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts), TIME_FORMAT)


def encode_metric_envelopes(metrics: DataFrame) -> DataFrame:
    """One envelope per metric row, with a NULL key.  NULL text is written as
    ``""`` and a NULL route id as 0; NaN and infinities become the strings the
    JSON writer uses for them."""
    payload = F.struct(
        F.col("metric_id").alias("metricid"),
        F.col("metric_type").alias("metrictype"),
        F.col("value").alias("value"),
        utc_text("ts").alias("timestamp"),
        F.coalesce(F.col("route_id"), F.lit(0).cast("long")).alias("routeid"),
        F.coalesce(F.col("transport_type"), F.lit("")).alias("transporttype"),
        F.coalesce(F.col("operator_name"), F.lit("")).alias("operatorname"),
        F.coalesce(F.col("passenger_name"), F.lit("")).alias("passengername"),
    )
    value = F.to_json(F.struct(_schema_literal().alias("schema"), payload.alias("payload")))
    return metrics.select("metric_id", F.lit(None).cast("string").alias("key"), value.alias("value"))


def decode_metric_envelopes(messages: DataFrame, extra: dict[str, str] = KNOWN_EXTRA) -> DataFrame:
    """Typed metric rows from the envelopes of a mixed results topic, one per
    accepted message (redelivered copies included), with partition and offset.
    ``extra`` names further payload fields to read, with their types.

    One parse binds ``payload`` straight to the typed payload schema; raw
    numbers, arrays, other objects and truncated text leave it NULL."""
    payload = T.StructType([*PAYLOAD.fields, *[T.StructField(name, T.StringType()) for name in extra]])
    envelope = T.StructType([T.StructField("payload", payload)])
    # exploded, so that the text is parsed once and not again for each condition on its fields
    payloads = F.explode(F.array(F.from_json("value", envelope)["payload"])).alias("_p")
    p = messages.where(is_object(F.col("value"))).select("partition", "offset", payloads)
    p = p.withColumns({"_id": text_value(F.col("_p.metricid")), "_type": text_value(F.col("_p.metrictype"))})
    ts_text = F.col("_p.timestamp")
    ok = (
        F.col("_p").isNotNull()
        & F.col("_id").isNotNull()
        & F.col("_type").isNotNull()
        & F.col("_p.value").isNotNull()
        & F.coalesce(ts_text.rlike(TIME_TEXT), F.lit(False))
    )
    ts = F.from_utc_timestamp(F.try_to_timestamp(ts_text, F.lit(TIME_FORMAT)), F.current_timezone())
    return (
        p.where(ok)
        .select(
            F.col("_id").alias("metric_id"),
            F.col("_type").alias("metric_type"),
            F.col("_p.value").alias("value"),
            ts.alias("ts"),
            F.col("_p.routeid").alias("route_id"),
            F.col("_p.transporttype").alias("transport_type"),
            F.col("_p.operatorname").alias("operator_name"),
            F.col("_p.passengername").alias("passenger_name"),
            *[F.col("_p")[name].try_cast(kind).alias(name) for name, kind in extra.items()],
            "partition",
            "offset",
        )
        .where(F.col("ts").isNotNull())
    )
