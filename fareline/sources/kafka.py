"""Kafka topics as message tables.

The decoders in this package read rows of ``(key, value, timestamp,
partition, offset)`` with text key and value.  A Kafka source gives the same
columns with binary key and value; ``topic_messages`` maps one to the other,
so ``decoded_trips(topic_messages(spark.readStream.format("kafka")...load()))``
is the live form of the trip ingest.  The Kafka connector package must be on
the classpath for ``read_topic`` and ``write_topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as message rows: key and value decoded as UTF-8 text."""
    return kafka_rows.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
    )


def topic_position() -> F.Column:
    """A position that orders a partition's messages by offset and keeps
    partitions apart (partition in the bits above 2**40)."""
    return F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")


def record_order(messages: DataFrame) -> DataFrame:
    """Adds ``ts`` (message time) and ``seq`` (``topic_position``)."""
    return messages.withColumn("ts", F.col("timestamp")).withColumn("seq", topic_position())


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    rows = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return topic_messages(rows)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed text messages (the encoders' output) to a topic in batch."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
