"""Plan checks: batch plans stay JVM-side, never pair all rows, and push
filters and column pruning into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from fareline import jobs, schemas
from fareline.operators.scan import running, running_sum
from fareline.streaming import queries

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(jobs, n).__module__ == "fareline.jobs"
              and n not in {"decode_trips", "decode_routes", "route_table_from_messages",
                            "metrics_table_roundtrip", "results_to_metrics_table", "load_trip_facts"}]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_pairs(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.max_occupancy_per_operator(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "IsNotNull(operator_name)" in pushed and "GreaterThan(capacity,0)" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"operator_name", "capacity", "current_passengers"}


def test_route_lookup_is_not_an_interval_join(spark, small_dir):
    text = plan_text(jobs.trips_with_route_asof(spark, small_dir))
    assert "Window" in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_running_scan_shuffles_input_columns_and_summed_up_totals(spark):
    rows = spark.range(9).select("id", F.timestamp_seconds("id").alias("ts"))
    totals = running(rows, [], ["ts", "id"], [running_sum("total", 2 * F.col("id"))])
    assert "partial_sum" in plan_text(totals)
    steps = spark._jvm.PythonSQLUtils.explainString(totals._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", steps)
    assert any(re.fullmatch(r"id#\d+L?, ts#\d+, _scan_bucket#\d+L?", columns) for columns in shuffled), shuffled


def test_running_totals_read_each_input_once(spark):
    trips, log = [spark.createDataFrame([[None] * len(schema)], schema) for schema in (schemas.TRIP, schemas.ROUTE)]
    assert plan_text(queries.running_totals(trips, log)).count("Scan ExistingRDD") == 2
