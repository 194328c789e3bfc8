"""Idempotent per-micro-batch sinks and the reads that turn them into state.

A changelog sink writes every micro-batch's rows under ``batch_id=N``,
overwriting that folder, so a replayed batch (after a failure between the
write and the checkpoint commit) replaces its own output instead of adding
to it.  The current state is read back as, per key, the rows of the latest
batch that wrote the key.

Every ``FOLD_EVERY`` batches the current state is also written as one folded
table, so that readers need it and the batches after it only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
FOLD_EVERY = 50


def batch_folder(path: str, batch_id: int | str) -> str:
    return f"{path}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int | str, options: dict[str, str] | None = None) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").options(**(options or {})).parquet(batch_folder(path, batch_id))


def append_to_log(df: DataFrame, path: str, batch_id: int, current: Callable[[], DataFrame | None]) -> None:
    """Write one micro-batch's rows to a changelog; from time to time fold the log to its ``current`` rows."""
    write_batch(df, path, batch_id)
    if (batch_id + 1) % FOLD_EVERY == 0:
        state = current()
        if state is not None:
            write_batch(state, f"{path}-folded", batch_id)


def changelog_writer(spark: SparkSession, path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        append_to_log(batch_df, path, batch_id, lambda: latest_per_key(spark, path, keys))

    return write


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A changelog's rows with their ``batch_id``: the last folded table and the batches after it.

    A folded table counts only once a later batch exists: its own batch has ended
    by then, so the table is whole.
    """
    log, folded = read_batches(spark, path), read_batches(spark, f"{path}-folded")
    if log is None or folded is None:
        return log
    for (at,) in folded.select(BATCH).distinct().orderBy(F.desc(BATCH)).limit(2).collect():
        later = log.where(F.col(BATCH) > at)
        if not later.isEmpty():
            return folded.where(F.col(BATCH) == at).unionByName(later)
    return log


def read_batches(spark: SparkSession, path: str, merge_schema: bool = False, base: str | None = None) -> DataFrame | None:
    """Every batch's rows with their ``batch_id``; None before the first batch.

    ``path`` may name some folders of the table ``base`` by a pattern."""
    reader = spark.read.option("mergeSchema", merge_schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" or "Unable to infer schema" in str(error):
            return None  # no folder yet, or one without files
        raise


def latest_per_key(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """Per key, the row written by the latest batch (update-mode aggregates
    write one row per changed key per batch), or by the latest one ``before`` a batch."""
    df = read_log(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest) if keys else df.agg(latest)
    return grouped.where(F.col("_latest").isNotNull()).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def leader_writer(
    spark: SparkSession, folder: str, rank: Callable[[DataFrame], Column], keys: tuple[str, ...] = ()
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: keeps the changed first-level rows and a
    durable leader (one for each of ``keys``) versioned by batch id.  The new leader
    is the best of the stored one and the batch's changed rows, which is exact when
    first-level values only grow (counts)."""
    leader_path = f"{folder}/leader"

    def write(batch_df: DataFrame, batch_id: int) -> None:
        cols = batch_df.columns
        stored = read_batches(spark, batch_folder(leader_path, batch_id - 1))
        candidates = batch_df if stored is None else batch_df.unionByName(stored.select(*cols))
        ranked = F.struct(rank(candidates).alias("k"), F.struct(*[F.col(c) for c in cols]).alias("row"))
        best = candidates.groupBy(*keys).agg(F.min(ranked).alias("best")).where(F.col("best").isNotNull())
        write_batch(best.select("best.row.*"), leader_path, batch_id)

    return write


def corrected_sums(
    spark: SparkSession, folder: str, keys: list[str], contributions: dict[str, Column]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: sums over the current rows of a keyed aggregate, kept in ``folder``/sums.

    ``contributions`` say what a row adds to each sum.  An updated row takes out what the
    row before it added, so a micro-batch costs what it changes.  Each batch starts from
    the sums of the batch before; a replay therefore counts nothing twice.
    """
    log, sums = f"{folder}/changelog", f"{folder}/sums"

    def added(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*[(sign * F.coalesce(c, F.lit(0))).cast("long").alias(name) for name, c in contributions.items()])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        append_to_log(batch_df, log, batch_id, lambda: latest_per_key(spark, log, keys))
        updated = read_batches(spark, batch_folder(log, batch_id))
        parts = [added(updated, 1)]
        before = latest_per_key(spark, log, keys, before=batch_id)
        if before is not None:
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
            parts.append(added(before.alias("old").join(updated.alias("new"), same, "left_semi"), -1))
        if batch_id > 0:
            parts.append(read_batches(spark, batch_folder(sums, batch_id - 1)))
        total = reduce(DataFrame.unionByName, parts).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in contributions])
        write_batch(total, sums, batch_id)

    return write
