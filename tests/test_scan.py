"""The bucketed running scan equals a record-by-record walk, whatever the
bucket size, for keyed and keyless scans, forwards and backwards."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.operators.scan import running, running_max, running_min, running_peak, running_sum

BASE = datetime(2024, 1, 1)

records = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 400), st.integers(-5, 20)),
    min_size=1,
    max_size=40,
)


def brute(rows, keyed, kind, exclusive=False, descending=False):
    out = {}
    ordered = sorted(rows, key=lambda r: (r[1], r[3]), reverse=descending)
    acc = {}
    for k, t, v, s in ordered:
        key = k if keyed else None
        prev = acc.get(key)
        if kind == "sum":
            new = v if prev is None else prev + v
        elif kind == "min":
            new = v if prev is None else min(prev, v)
        else:
            new = v if prev is None else max(prev, v)
        out[s] = prev if exclusive else new
        acc[key] = new
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, bucket=st.sampled_from([1, 7, 60, 100000]), keyed=st.booleans(), kind=st.sampled_from(["sum", "min", "max"]),
       exclusive=st.booleans(), descending=st.booleans())
def test_running_matches_walk(spark, rows, bucket, keyed, kind, exclusive, descending):
    data = [(k, BASE + timedelta(seconds=t), v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp, v long, seq long")
    agg = {"sum": running_sum, "min": running_min, "max": running_max}[kind]("r", F.col("v"))
    got = running(df, ["k"] if keyed else [], ["ts", "seq"], [agg], bucket_seconds=bucket,
                  exclusive=exclusive, descending=descending)
    got_map = {r.seq: r.r for r in got.collect()}
    plain = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    assert got_map == brute(plain, keyed, kind, exclusive, descending)


def test_struct_running_max_is_latest_row(spark):
    data = [(1, BASE + timedelta(seconds=s), s, f"v{s}") for s in [5, 1, 9, 3]]
    df = spark.createDataFrame(data, "k int, ts timestamp, seq long, label string")
    got = running(df, ["k"], ["ts", "seq"], [running_max("last", F.struct("ts", "seq", "label"))], bucket_seconds=2)
    assert {r.seq: r["last"]["label"] for r in got.collect()} == {1: "v1", 3: "v3", 5: "v5", 9: "v9"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, bucket=st.sampled_from([1, 7, 60, 100000]), keyed=st.booleans(), exclusive=st.booleans())
def test_running_peak_matches_walk(spark, rows, bucket, keyed, exclusive):
    """A third of the rows have no value of their own; they only add their step."""
    data = [(k, BASE + timedelta(seconds=t), v, None if i % 3 == 0 else 2 * v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp, step long, v long, seq long")
    got = running(df, ["k"] if keyed else [], ["ts", "seq"], [running_peak("r", F.col("step"), F.col("v"))],
                  bucket_seconds=bucket, exclusive=exclusive)
    sums, best, want = {}, {}, {}
    for k, _, step, v, seq in sorted(data, key=lambda r: (r[1], r[4])):
        k = k if keyed else None
        before, sums[k] = best.get(k), sums.get(k, 0) + step
        if v is not None:
            best[k] = max(v + sums[k], best.get(k, v + sums[k]))
        want[seq] = before if exclusive else best.get(k)
    assert {r.seq: r.r for r in got.collect()} == want
