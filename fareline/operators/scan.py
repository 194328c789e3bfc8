"""Running (prefix) aggregates over a record order, safe for hot keys.

A plain ``sum().over(partitionBy(key).orderBy(...))`` sends every row of a key
to one task; with a key holding a third of all trips that task is the whole
job.  This operator splits each key's rows into time buckets instead:

1. rows are shuffled by (key, bucket) and each bucket is scanned on its own,
   one Window pass giving every row its in-bucket running value.  Only the
   columns of the input are shuffled; values are taken from them afterwards;
2. every bucket's total is a small row, summed up before the shuffle unless
   it depends on the order of the rows; a window over those rows, partitioned
   by key only, gives each bucket the total of all earlier buckets (its carry);
3. the carry is joined back on (key, bucket), which the scanned rows already
   are partitioned and sorted by, and combined with the in-bucket value.

Sum, min and max are supported; min and max take any orderable value, structs
included, which is how arg-min, arg-max and "last row so far" are expressed.
A fourth kind, the peak, is the highest value so far on top of a running sum.  A
bucket passes on two numbers for it, its sum and its own peak, and these combine in
any grouping.  Peaks of running sums and counters that may be set forward are peaks.
The bucket table holds at most one row per (key, bucket), so the only
unpartitioned window (for keyless scans) covers one row per bucket of the time
span, never the data itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

BUCKET = "_scan_bucket"
DEFAULT_BUCKET_SECONDS = 60
#: For keys as many as routes or passengers, most of them with few rows: in narrow buckets there would be as many totals as rows.
MANY_KEYS_BUCKET_SECONDS = 86400
# Session setting that overrides the bucket width for every scan that does not
# pass one: narrower buckets bound the rows of a hot key in one window group.
BUCKET_CONF = "spark.fareline.scan.bucketSeconds"


def bucket_seconds_for(df: DataFrame, default: int = DEFAULT_BUCKET_SECONDS) -> int:
    value = df.sparkSession.conf.get(BUCKET_CONF, None)
    return int(value) if value else default


def time_bucket(ts: Column, seconds: int) -> Column:
    """The number of the ``seconds`` wide bucket, counted from the epoch, that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, kind (sum, min, max or peak) and input; a peak also has a summed ``step``."""

    name: str
    kind: str
    value: Column
    step: Column | None = None


def running_sum(name: str, value: Column) -> Running:
    return Running(name, "sum", value)


def running_min(name: str, value: Column) -> Running:
    return Running(name, "min", value)


def running_max(name: str, value: Column) -> Running:
    return Running(name, "max", value)


def running_peak(name: str, step: Column, value: Column | None = None) -> Running:
    """The highest ``value`` (0 by default) plus the sum of ``step`` up to its row; rows without a value only add their step."""
    return Running(name, "peak", F.lit(0).cast("long") if value is None else value, F.coalesce(step, F.lit(0)).cast("long"))


FRACTIONS = (T.FloatType(), T.DoubleType())
_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "peak": F.max}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    aggs: list[Running],
    time_col: str = "ts",
    bucket_seconds: int | None = None,
    exclusive: bool = False,
    descending: bool = False,
    sum_first: bool = True,
) -> DataFrame:
    """Add each running aggregate, taken over the rows of the same keys up to
    and including the current row in ``order``.

    ``order`` must begin with ``time_col`` (a timestamp); ties in ``order``
    are separate steps in an arbitrary but fixed order, so identical copies
    each get their own row.  Keys should be non-null; NULL keys form no group.
    ``exclusive`` leaves the current row out (rows strictly before it), and
    ``descending`` walks the order backwards, so an exclusive descending min
    of the order itself is the next row and an exclusive max the previous one.

    ``sum_first`` adds up the buckets' totals before the shuffle.  Without it they
    are taken from the shuffled rows: better where ``df`` is itself a running scan
    by other keys, whose tasks hold a few rows of every bucket.
    """
    for a in aggs:
        if a.kind not in _AGG:
            raise ValueError(f"unknown running aggregate kind {a.kind!r}")
    bucket_seconds = bucket_seconds or bucket_seconds_for(df)
    bucket = time_bucket(F.col(time_col), bucket_seconds)
    columns = df.columns
    peaks = [a for a in aggs if a.kind == "peak"]
    bucketed = df.select("*", bucket.alias(BUCKET))
    values = [a.value.alias(f"_v_{a.name}") for a in aggs] + [a.step.alias(f"_s_{a.name}") for a in peaks]
    staged = bucketed.repartition(*keys, BUCKET).select("*", *values)
    # Peaks depend on the order of the rows, and so do the last digits of a sum of fractions.
    in_order = not sum_first or bool(peaks) or any(a.kind == "sum" and staged.schema[f"_v_{a.name}"].dataType in FRACTIONS for a in aggs)

    if descending:
        order = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    last = -1 if exclusive else Window.currentRow
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    running_frame = in_bucket.rowsBetween(Window.unboundedPreceding, last)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if peaks:  # in the same pass over the sorted bucket, each value is lifted by the steps before it
        steps = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        staged = staged.withColumns(
            {f"_v_{a.name}": F.col(f"_v_{a.name}") + F.sum(f"_s_{a.name}").over(steps) for a in peaks}
        )
    # One Window pass gives each row its in-bucket running value.  Where totals are not
    # summed up first it also gives the bucket's total, which its first row then carries.
    local = staged.select(
        *columns,
        BUCKET,
        *[_AGG[a.kind](f"_v_{a.name}").over(running_frame).alias(f"_l_{a.name}") for a in aggs],
        *([F.row_number().over(in_bucket).alias("_pos")] if in_order else []),
        *[_AGG[a.kind](f"_v_{a.name}").over(whole_bucket).alias(f"_t_{a.name}") for a in aggs if in_order],
        *[F.sum(f"_s_{a.name}").over(whole_bucket).alias(f"_u_{a.name}") for a in peaks],
    )

    bucket_order = F.col(BUCKET).desc() if descending else F.col(BUCKET)
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    if in_order:
        totals = local.where(F.col("_pos") == 1)
    else:
        totals = bucketed.select(*keys, BUCKET, *values).groupBy(*keys, BUCKET).agg(
            *[_AGG[a.kind](f"_v_{a.name}").alias(f"_t_{a.name}") for a in aggs]
        )
    if peaks:  # steps of all earlier buckets, which lift this bucket's peak
        lifts = {f"_b_{a.name}": F.coalesce(F.sum(f"_u_{a.name}").over(before), F.lit(0)) for a in peaks}
        totals = totals.withColumns(lifts).withColumns(
            {f"_t_{a.name}": F.col(f"_t_{a.name}") + F.col(f"_b_{a.name}") for a in peaks}
        )
    carry = totals.select(
        *keys, BUCKET, *[_AGG[a.kind](f"_t_{a.name}").over(before).alias(f"_c_{a.name}") for a in aggs],
        *[f"_b_{a.name}" for a in peaks],
    )

    joined = local.join(carry, on=[*keys, BUCKET], how="left")

    def local_value(a: Running) -> Column:
        return F.col(f"_l_{a.name}") + F.col(f"_b_{a.name}") if a.kind == "peak" else F.col(f"_l_{a.name}")

    return joined.select(
        *columns, *[_combine(a.kind, F.col(f"_c_{a.name}"), local_value(a)).alias(a.name) for a in aggs]
    )
