"""Exact streaming for metrics that depend on event-time order.

The peaks of running sums and the route in force at each trip depend on the order
of records by time, and late records may arrive days after later ones.  These
jobs keep the records themselves in a staged table, in one folder per day and
sorted by hour, and a summary of each hour:

* a micro-batch adds its records to their days under its batch id (a replay
  replaces them, so nothing counts twice);
* where they come after all records that their hour holds, only they are summed up, as a
  further piece of the hour;
* an hour that gets a record out of order, or has doubled since it was last summed up as a
  whole, is read and summed up again; other days are not listed, and files of other hours are
  skipped by their statistics;
* reading the result chains the pieces of all hours in time order.

In order, a record is thus read about three times, however small the micro-batches are.
The cost of a micro-batch depends on the hours it touches, not on the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareline.operators.scan import time_bucket
from fareline.plans.segments import BUCKET
from fareline.streaming.sinks import BATCH, append_to_log, read_log

HOUR_SECONDS = 3600
HOUR = "staged_hour"
DAY = "staged_day"
#: The micro-batch that wrote a piece of an hour, and whether the piece is the whole hour so far.
PIECE, WHOLE = "piece", "whole"


def _span() -> list[Column]:
    """First and last time of some records, and their number."""
    return [F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last"), F.count("*").alias("records")]


@dataclass(frozen=True)
class Hour:
    """The last time and the number of an hour's records, and how many its last whole summary covers."""

    last: int
    records: int
    summed: int


class HourlySummary:
    """A ``foreachBatch`` function that keeps ``summarise(records)`` for every clock hour, or for pieces of it.

    The records need a ``ts``; the summary needs the number of its hour in ``bucket``.
    What is known of the hours is kept in memory; after a restart, an hour is summed up as
    a whole when it is next touched.
    """

    def __init__(self, spark: SparkSession, folder: str, summarise: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.folder = folder
        self.records = f"{folder}/records"
        self.log = f"{folder}/hours"
        self.summarise = summarise
        self.hours: dict[int, Hour] = {}

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.withColumn(HOUR, time_bucket(F.col("ts"), HOUR_SECONDS))
        rows = rows.withColumns({DAY: F.floor(F.col(HOUR) / 24), BATCH: F.lit(batch_id)})
        touched = {r[HOUR]: r for r in rows.groupBy(HOUR).agg(*_span()).collect()}  # as many as the batch's time span has
        if not touched:
            return
        writer = rows.hint("rebalance", DAY).sortWithinPartitions(DAY, HOUR).write.partitionBy(DAY, BATCH)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.records)

        def staged(hours: list[int], within: str = "") -> DataFrame:
            days = {hour // 24 for hour in hours}
            reader = self.spark.read.schema(rows.schema).option("basePath", self.records)
            stored = reader.parquet(*[f"{self.records}/{DAY}={day}{within}" for day in days])
            return stored.where((F.col(BATCH) <= batch_id) & F.col(HOUR).isin(hours))

        whole = [hour for hour, new in touched.items() if not self._continues(hour, new)]
        pieces = [hour for hour in touched if hour not in whole]
        parts = ([staged(whole)] if whole else []) + ([staged(pieces, f"/{BATCH}={batch_id}")] if pieces else [])
        summary = self.summarise(reduce(DataFrame.unionByName, parts).drop(HOUR, DAY, BATCH))
        summary = summary.withColumns({PIECE: F.lit(batch_id).cast("long"), WHOLE: F.col(BUCKET).isin(whole)})
        append_to_log(summary, self.log, batch_id, self._pieces)
        self._remember(touched, whole, pieces, staged, batch_id)

    def _continues(self, hour: int, new: Row) -> bool:
        """Whether new records may be a piece of their own: all stored ones are earlier, and the hour has not doubled."""
        known = self.hours.get(hour)
        return known is not None and known.last < new["first"] and known.records + new["records"] < 2 * known.summed

    def _remember(self, touched: dict[int, Row], whole: list[int], pieces: list[int], staged: Callable, batch_id: int) -> None:
        for hour in pieces:
            known, new = self.hours[hour], touched[hour]
            self.hours[hour] = Hour(new["last"], known.records + new["records"], known.summed)
        unknown = [hour for hour in whole if hour not in self.hours]  # new, or written before a restart
        spans = {r[HOUR]: r for r in staged(unknown).groupBy(HOUR).agg(*_span()).collect()} if unknown and batch_id else touched
        for hour in whole:
            known, new = self.hours.get(hour), touched[hour]
            last, records = (spans[hour]["last"], spans[hour]["records"]) if known is None else (
                max(known.last, new["last"]), known.records + new["records"])
            self.hours[hour] = Hour(last, records, records)

    def _pieces(self) -> DataFrame | None:
        """Of every hour, the latest summary of the whole and the pieces after it."""
        log = read_log(self.spark, self.log)
        if log is None:
            return None
        since = log.where(WHOLE).groupBy(BUCKET).agg(F.max(PIECE).alias("since"))
        return log.join(since, BUCKET).where(F.col(PIECE) >= F.col("since")).drop("since", BATCH)

    def current(self) -> DataFrame | None:
        """The summaries of all hours, in one or more pieces each, whose ``bucket`` orders them; None before the first."""
        pieces = self._pieces()
        return None if pieces is None else pieces.withColumn(BUCKET, F.struct(BUCKET, PIECE)).drop(PIECE, WHOLE)
