"""Summaries of hours, days and months, kept up to date by a stream.

Values that depend on record order, under arbitrary lateness, can be composed from
summaries of consecutive times.  This sink keeps the records by day and a tree of
summaries.  Where a micro-batch's records come after all that their hour holds, the
hour's summary absorbs them and no stored record is read.  Only hours that get a record
out of order are summed up anew.  Then only the summaries on the way up are read: the
other hours of those days, and the other days of those months.  The cost depends on the
times that a micro-batch touches, not on the length of the history.

Each part of a level (the hours of one day, the days of one month) is a folder with
two versions.  A batch replaces the older one, so that a repeated batch finds what the
batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.scan import time_bucket
from fareline.plans.segments import BUCKET
from fareline.streaming.sinks import BATCH, read_batches

HOUR_SECONDS = 3600
HOUR, DAY, UNIT, SLOT = "staged_hour", "staged_day", "unit", "slot"

#: Hours in a day, and days in a month of this tree.
WIDTHS = (24, 32)


class SummaryTree:
    """A ``foreachBatch`` function over records with a ``ts``.

    ``summarise(records, seconds)`` returns summaries of buckets that many seconds wide,
    with the bucket's number in ``bucket`` and, on at least one row for each bucket that has
    records, the time of the last one in ``latest``.  ``merge(summaries, n)`` makes one
    bucket of every ``n``.
    """

    def __init__(
        self, spark: SparkSession, folder: str,
        summarise: Callable[[DataFrame, int], DataFrame], merge: Callable[[DataFrame, int], DataFrame],
    ):
        self.spark, self.folder, self.summarise, self.merge = spark, folder, summarise, merge

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = time_bucket(F.col("ts"), HOUR_SECONDS)
        rows = batch_df.withColumns({HOUR: hour, DAY: F.floor(hour / WIDTHS[0]), BATCH: F.lit(batch_id)})
        self._replace(rows.hint("rebalance", DAY).sortWithinPartitions(DAY, HOUR), "records", DAY, BATCH)
        stored = self.records(batch_id)
        if stored is None:
            return
        firsts = dict(stored.groupBy(HOUR).agg(F.unix_micros(F.min("ts"))).collect())  # as many hours as the batch's time span has
        touched, units = list(firsts), {h // WIDTHS[0] for h in firsts}
        changed = self._changed_hours(firsts, units, batch_id)
        for level, width in enumerate((*WIDTHS, None)):
            self._write(f"level{level}", changed, touched, width, units, batch_id)
            if width is not None:
                whole = self._read(f"level{level}", UNIT, units).where(F.col(BATCH) == batch_id)
                changed, touched = self.merge(whole.drop(UNIT, SLOT, BATCH), width), list(units)
                units = {u // WIDTHS[level + 1] for u in units} if level + 1 < len(WIDTHS) else {0}

    def records(self, batch_id: int) -> DataFrame | None:
        """The stored records of one batch; None if it has none."""
        folder = f"{self.folder}/records"
        return read_batches(self.spark, f"{folder}/{DAY}=*/{BATCH}={batch_id}", base=folder)

    def _changed_hours(self, firsts: dict[int, int], units: set[int], batch_id: int) -> DataFrame:
        """New summaries of the hours that the batch has records of, given the time of its first record in each."""
        added = self._read("records", DAY, units, f"/{BATCH}={batch_id}")
        stored = self._before("level0", units, batch_id)
        if stored is None:
            return self.summarise(added.drop(HOUR, DAY, BATCH), HOUR_SECONDS)
        stored = stored.where(F.col(BUCKET).isin(list(firsts))).drop(UNIT, SLOT, BATCH, "newest")
        ends = stored.groupBy(BUCKET).agg(F.unix_micros(F.max("latest"))).collect()
        redone = [hour for hour, latest in ends if latest >= firsts[hour]]
        if redone:
            whole = self._read("records", DAY, {h // WIDTHS[0] for h in redone})
            whole = whole.where((F.col(BATCH) <= batch_id) & F.col(HOUR).isin(redone))
            added = added.where(~F.col(HOUR).isin(redone)).unionByName(whole)
            stored = stored.where(~F.col(BUCKET).isin(redone))
        changed = self.summarise(added.drop(HOUR, DAY, BATCH), HOUR_SECONDS)
        if len(redone) == len(ends):
            return changed
        pieces = stored.withColumn(BUCKET, F.col(BUCKET) * 2).unionByName(changed.withColumn(BUCKET, F.col(BUCKET) * 2 + 1))
        return self.merge(pieces, 2)

    def _read(self, table: str, unit: str, units: set[int], part: str = "") -> DataFrame | None:
        folder = f"{self.folder}/{table}"
        return read_batches(self.spark, f"{folder}/{unit}={{{','.join(map(str, sorted(units)))}}}{part}", base=folder)

    def _before(self, table: str, units: set[int], batch_id: int) -> DataFrame | None:
        """The units as the batches before this one left them, with the ``newest`` batch and slot of each."""
        stored = self._read(table, UNIT, units)
        if stored is None:
            return None
        old = stored.where(F.col(BATCH) < batch_id)
        newest = F.broadcast(old.groupBy(UNIT).agg(F.max(F.struct(BATCH, SLOT)).alias("newest")))
        return old.join(newest, UNIT).where(F.col(BATCH) == F.col(f"newest.{BATCH}"))

    def _replace(self, rows: DataFrame, table: str, *parts: str) -> None:
        writer = rows.write.partitionBy(*parts).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/{table}")

    def _write(
        self, table: str, changed: DataFrame, touched: list[int], width: int | None, units: set[int], batch_id: int
    ) -> None:
        """Write the touched units anew: their changed buckets and the others of their newest version."""
        unit = F.floor(F.col(BUCKET) / width) if width else F.lit(0)
        rows = changed.withColumn(UNIT, unit.cast("long"))
        old = self._before(table, units, batch_id)
        if old is None:
            rows = rows.withColumn(SLOT, F.lit(0))
        else:
            newest = F.broadcast(old.groupBy(UNIT).agg(F.first("newest").alias("newest")))
            rows = rows.unionByName(old.where(~F.col(BUCKET).isin(touched)).select(*rows.columns)).join(newest, UNIT, "left")
            rows = rows.withColumn(SLOT, 1 - F.coalesce(f"newest.{SLOT}", F.lit(1))).drop("newest")
        self._replace(rows.withColumn(BATCH, F.lit(batch_id)).hint("rebalance", UNIT), table, UNIT, SLOT)

    def current(self) -> DataFrame | None:
        """The summaries of all months; None before the first."""
        stored = self._read(f"level{len(WIDTHS)}", UNIT, {0})
        if stored is None:
            return None
        return stored.where(F.col(BATCH) == stored.agg(F.max(BATCH)).scalar()).drop(UNIT, SLOT, BATCH)
