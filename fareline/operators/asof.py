"""As-of lookup of a keyed change log: the log row in force at each probe row.

A probe row (a trip, a request) sees the latest log row of its key whose time
is at or before its own, log rows winning ties on time.  Instead of an
interval join, which pairs every probe row with every version of its key, both
inputs are merged into one time line per key and the latest log row is carried
forward as a running max of ``struct(ts, seq, ...)`` (see ``scan.running``),
so hot keys are split into time buckets like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.scan import MANY_KEYS_BUCKET_SECONDS, bucket_seconds_for, running, running_max, running_sum

KIND = "_asof_kind"
LOG_KIND = 0
PROBE_KIND = 1


def asof(
    probe: DataFrame,
    log: DataFrame,
    key: str,
    log_fields: list[str],
    state_col: str = "state",
    probe_total: tuple[str, str] | None = None,
    probe_seq: str = "seq",
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Every probe row with a non-null key, plus ``state_col``: the struct
    ``(ts, seq, *log_fields)`` of the latest log row of its key with
    ``ts <=`` the probe's ts (NULL if none).

    ``probe_total=(name, column)`` also adds the running sum of a whole-number
    ``column`` over the probe rows of the same key up to and including each row,
    computed in the same pass.
    """
    # Key and order are carried once for both inputs, other columns as they are.  What is put
    # together from them, such as the state of a log row, is made after the shuffle.
    time_line = {"_asof_key": key, "_asof_ts": "ts"}
    shared = {c: name for name, c in time_line.items() if probe.schema[c].dataType == log.schema[c].dataType}
    if probe.schema[probe_seq].dataType == T.LongType():
        shared[probe_seq] = "_asof_seq"
    probe_columns = {c: shared.get(c, f"_asof_probe_{c}") for c in probe.columns}

    def side(df: DataFrame, kind: int, seq: str, columns: dict[str, str]) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            *[F.col(c).alias(name) for name, c in time_line.items()], F.col(seq).cast("long").alias("_asof_seq"),
            F.lit(kind).alias(KIND), *[F.col(c).alias(name) for c, name in columns.items()],
        )

    log_columns = {f: f"_asof_log_{f}" for f in log_fields}
    merged = side(probe, PROBE_KIND, probe_seq, {c: name for c, name in probe_columns.items() if c not in shared}).unionByName(
        side(log, LOG_KIND, "seq", log_columns), allowMissingColumns=True
    )
    state = F.struct(
        F.col("_asof_ts").alias("ts"), F.col("_asof_seq").alias("seq"), *[F.col(name).alias(f) for f, name in log_columns.items()]
    )
    aggs = [running_max(state_col, F.when(F.col(KIND) == LOG_KIND, state))]
    if probe_total:
        value = F.when(F.col(KIND) == PROBE_KIND, F.col(probe_columns[probe_total[1]]))
        aggs.append(running_sum(probe_total[0], value.cast("long")))
    scanned = running(
        merged,
        keys=["_asof_key"],
        order=["_asof_ts", KIND, "_asof_seq"],
        aggs=aggs,
        time_col="_asof_ts",
        bucket_seconds=bucket_seconds or bucket_seconds_for(probe, MANY_KEYS_BUCKET_SECONDS),
    )
    out = [F.col(name).alias(c) for c, name in probe_columns.items()] + [F.col(state_col)]
    if probe_total:
        out.append(F.col(probe_total[0]))
    return scanned.where(F.col(KIND) == PROBE_KIND).select(*out)
