"""The metrics table: an append-only Parquet table of metric rows.

Every batch of appended rows has a folder of its own, named by the batch.  A
batch that is written again replaces its folder, so a replay adds nothing, and
no append has to look at what is stored.  Rows keep the partition and offset of
their message; reading keeps, for each metric id, the copy with the lowest.

A newly declared field becomes a new column.  Its type may change from batch to
batch, so its values are stored as text beside their type, and read as the
narrowest type that holds them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schemas import METRIC_COLUMNS
from fareline.sources.results_topic import widest
from fareline.streaming.sinks import read_batches, write_batch

DELIVERY = ["partition", "offset"]
#: The id in lower case.  Its Bloom filters let a lookup skip the files without it.
ID_KEY = "id_key"
BLOOM_FILTER = {f"parquet.bloom.filter.enabled#{ID_KEY}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class MetricsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rows: DataFrame, batch: int | str | None = None) -> None:
        """Append rows under the name ``batch``, replacing an earlier attempt of the
        same batch; without a name they are always added.  Rows without a
        partition and offset count as delivered before all others."""
        batch = batch if batch is not None else uuid.uuid4().hex
        added = {f.name: f.dataType.simpleString() for f in rows.schema if f.name not in (*METRIC_COLUMNS, *DELIVERY)}
        columns = {c: F.lit(None).cast("bigint") for c in DELIVERY if c not in rows.columns}
        columns |= {c: F.col(c).cast("string") for c in added}
        if added:
            types = self.spark.createDataFrame(list(added.items()), "field string, type string")
            write_batch(types.coalesce(1), f"{self.path}-fields", batch)
        write_batch(rows.withColumns(columns | {ID_KEY: F.lower("metric_id")}), self.path, batch, BLOOM_FILTER)

    def added_fields(self) -> dict[str, str]:
        """The types of the columns beyond the base ones."""
        stored = read_batches(self.spark, f"{self.path}-fields")
        rows = [] if stored is None else stored.groupBy("field").agg(F.collect_set("type").alias("types")).collect()
        return {r["field"]: widest(set(r["types"])) for r in rows}

    def read(self, metric_id: str | None = None) -> DataFrame | None:
        """One row per metric id, the base columns first, then any added ones; None before the first append.

        With a ``metric_id``, only its row, whether its letters are stored large or small."""
        stored = read_batches(self.spark, self.path, merge_schema=True)
        if stored is None:
            return None
        if metric_id is not None:
            stored = stored.where(F.col(ID_KEY) == metric_id.lower())
        extra = [c for c in stored.columns if c not in (*METRIC_COLUMNS, *DELIVERY, ID_KEY, "batch_id")]
        values = [c for c in (*METRIC_COLUMNS, *extra) if c != "metric_id"]
        first = F.min(F.struct(*DELIVERY, *values)).alias("first")
        rows = stored.groupBy("metric_id").agg(first).select("metric_id", *[F.col("first")[c].alias(c) for c in values])
        types = self.added_fields()
        return rows.select(*METRIC_COLUMNS, *[F.col(c).cast(types.get(c, "string")).alias(c) for c in extra])
