"""The route service over time: runs of requests applied to one lasting route log.

A run sees what earlier runs wrote and appends its own writes, so the log after the
last run does not depend on where the requests were cut into runs.  The entries of a
route are ordered by time; at equal times the original records come first, then
requests by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.scan import running, running_max, running_peak, running_sum
from fareline.schemas import ROUTE_ATTRIBUTES
from fareline.sources.route_topic import encode_routes
from fareline.streaming.sinks import BATCH, batch_folder, read_batches, write_batch

#: The order of a route's log entries; ``stage`` is 0 for original records and 1 for requests.
ENTRY_ORDER = ["ts", "stage", "seq"]
ENTRY = ["route_id", *ROUTE_ATTRIBUTES, *ENTRY_ORDER, "deleted"]
REQUEST = ["request_id", "route_id", *ROUTE_ATTRIBUTES, "ts"]


def entries_of(route_log: DataFrame) -> DataFrame:
    """Original route records as log entries."""
    return route_log.where(F.col("route_id").isNotNull()).withColumn("stage", F.lit(0)).select(*ENTRY)


def written_entries(requests: DataFrame) -> DataFrame:
    """The entries that accepted requests write, at their own time."""
    return requests.withColumns({"stage": F.lit(1), "seq": F.col("request_id"), "deleted": F.lit(False)})


def number_adds(requests: DataFrame, largest: Column) -> DataFrame:
    """The add requests with their route ids.

    One without an id gets the largest id so far plus one; ``largest`` is the one
    before the first request.  A given id moves the count forward if it is larger.  As
    a count that is only raised or set forward, this is a running peak.
    """
    is_add, given = F.col("action") == "add", F.col("route_id")
    fresh = F.when(is_add & given.isNull(), 1).otherwise(0).cast("long")
    counted = running(
        requests.where(is_add), [], ["ts", "request_id"],
        [running_sum("_fresh", fresh), running_peak("_given", -fresh, given)],
    )
    so_far = F.col("_fresh") + F.greatest(F.coalesce(largest, F.lit(0).cast("long")), F.col("_given"))
    return counted.withColumn("route_id", F.coalesce(given, so_far)).select(*REQUEST)


def decide_updates(updates: DataFrame, entries: DataFrame) -> DataFrame:
    """Update requests with ``accepted`` and the ``reason`` for a refusal.

    One is accepted if its route exists just before it: the latest of ``entries``
    (``route_id``, ``ts``, ``stage``, ``seq``, ``deleted``) before the request is not a delete.
    """
    request, entry = F.struct(*REQUEST), F.struct(*ENTRY_ORDER, "deleted")
    known = updates.where(F.col("route_id").isNotNull())
    asked = known.select("route_id", "ts", F.lit(1).alias("stage"), F.col("request_id").alias("seq"), request.alias("request"))
    touched = entries.join(known.select("route_id").distinct(), "route_id", "left_semi")
    line = asked.unionByName(touched.select("route_id", *ENTRY_ORDER, entry.alias("entry")), allowMissingColumns=True)
    seen = running(line, ["route_id"], ENTRY_ORDER, [running_max("before", F.col("entry"))]).where(F.col("request").isNotNull())
    reason = F.when(F.col("before").isNull(), F.lit("unknown_route")).when(F.col("before.deleted"), F.lit("deleted"))
    decided = seen.select("request.*", reason.alias("reason")).unionByName(
        updates.where(F.col("route_id").isNull()).select(*REQUEST, F.lit("missing_id").alias("reason"))
    )
    return decided.withColumn("accepted", F.col("reason").isNull())


class RouteLog:
    """A route log that lasts: original records, and under ``folder`` what each run of requests wrote.

    Runs have rising numbers.  A run that is repeated after a failure replaces its own
    output and does not see it, so it comes to the same result.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, folder: str):
        self.spark, self.records, self.folder = spark, records, folder

    def entries(self, before: int | None = None) -> DataFrame:
        """All entries, or those that a run with the number ``before`` builds on."""
        added = read_batches(self.spark, f"{self.folder}/written")
        if added is None:
            return entries_of(self.records)
        return entries_of(self.records).unionByName((added if before is None else added.where(F.col(BATCH) < before)).select(*ENTRY))

    def apply(self, requests: DataFrame, run: int) -> DataFrame:
        """Apply one run of requests and return its own writes, with ``change`` (``insert`` or ``update``).

        They are also published as keyed route messages (``published``).  Refused
        requests are kept apart with a reason (``rejected``).
        """
        log = self.entries(before=run)
        adds = number_adds(requests, log.agg(F.max("route_id")).scalar())
        entries = log.unionByName(written_entries(adds).select(*ENTRY))
        decided = decide_updates(requests.where(F.col("action") == "update"), entries)
        write_batch(decided, f"{self.folder}/decided", run)
        decided = self.spark.read.parquet(batch_folder(f"{self.folder}/decided", run))
        updates = decided.where("accepted").select(*REQUEST, F.lit("update").alias("change"))
        written = adds.withColumn("change", F.lit("insert")).unionByName(updates)
        write_batch(written_entries(written), f"{self.folder}/written", run)
        written = self.spark.read.parquet(batch_folder(f"{self.folder}/written", run))
        write_batch(encode_routes(written), f"{self.folder}/published", run)
        other = requests.where(~F.coalesce(F.col("action").isin("add", "update"), F.lit(False)))
        refused = decided.where("not accepted").select(*REQUEST, "reason").unionByName(
            other.select(*REQUEST, F.lit("unknown_action").alias("reason"))
        )
        write_batch(refused, f"{self.folder}/rejected", run)
        return written.select(*REQUEST, "change")

    def current_routes(self) -> DataFrame:
        """The routes that exist after all runs, each with its latest entry's values."""
        latest = self.entries().groupBy("route_id").agg(F.max(F.struct(*ENTRY_ORDER, "deleted", *ROUTE_ATTRIBUTES)).alias("row"))
        rows = latest.where(~F.col("row.deleted")).select("route_id", *[f"row.{c}" for c in (*ROUTE_ATTRIBUTES, "ts")])
        return rows.withColumn("capacity", F.coalesce("capacity", F.lit(0)))


def in_runs(requests: DataFrame, runs: int) -> list[DataFrame]:
    """The requests cut into consecutive runs that cover equal times."""
    first, last = requests.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return []
    width = (last - first) / runs
    parts = []
    for run in range(runs):
        part = requests.where(F.col("ts") >= F.lit(first + run * width))
        parts.append(part if run == runs - 1 else part.where(F.col("ts") < F.lit(first + (run + 1) * width)))
    return parts
