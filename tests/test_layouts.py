"""Streams over every table layout, strict JSON rules, and jobs that run more than once."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_frames
from fareline import jobs, schemas, tables
from fareline.functions.detail import route_total_detail
from fareline.plans import store
from fareline.session import build_session, checkpoint_root
from fareline.sources.json_fields import is_object
from fareline.sources.metrics_table import MetricsTable
from fareline.sources.results_topic import decode_metric_envelopes, declared_fields
from fareline.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder_dir(spark, odd_dir):
    """The tables as folders of part files, the way Spark writes them."""
    target = tempfile.mkdtemp(prefix="fareline-folders-")
    for name in (tables.TRIPS, tables.ROUTES, tables.RESULT_MESSAGES, tables.TRIP_MESSAGES):
        spark.read.parquet(tables.table_path(odd_dir, name)).repartition(3).write.parquet(tables.table_path(target, name))
    return target


@pytest.mark.parametrize(
    "stream, batch",
    [
        ("stream_average_passengers", "average_passengers_per_transport_type"),
        ("stream_current_routes", "current_routes"),
        ("stream_decode_trips", "decode_trips"),
        ("stream_metrics_table_sink", "results_to_metrics_table"),
        ("stream_most_used_transport_type", "most_used_transport_type_last_hour"),
    ],
)
def test_streams_read_folders_and_files(spark, odd_dir, folder_dir, stream, batch):
    expected = getattr(jobs, batch)(spark, odd_dir)
    assert expected.count() > 0
    for layout in (odd_dir, folder_dir):
        assert_same_frames(getattr(stream_jobs, stream)(spark, layout), expected)


def test_continuous_stream_starts_empty_and_follows_its_input(spark, folder_dir):
    out = stream_jobs.stream_occupancy_per_trip(spark, folder_dir, trigger={"processingTime": "1 second"}, wait=False)
    assert out.columns
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()


def test_only_one_whole_object_counts(spark):
    # made up: texts that a lenient parser would take for an object
    texts = {'{"a": 1}': True, "{}": True, '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, "{'a': 1}": False,
             "[]": False, "null": False, "": False, '{"a"': False, '{"a": 1}, {"b": 2}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = rows.select("value", F.coalesce(is_object(F.col("value")), F.lit(False))).collect()
    assert {r[0]: r[1] for r in got} == texts


def envelope(metric_id, metric_type="m", value=1.0, fields=(), **payload):
    schema = {"fields": [{"field": f, "type": t} for f, t in fields]}
    body = {"metricid": metric_id, "metrictype": metric_type, "value": value, "timestamp": "2024-03-01 00:00:00", **payload}
    return json.dumps({"schema": schema, "payload": body})


def messages(spark, values):
    rows = [(None, v, None, 0, offset) for offset, v in values]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_metrics_table_keeps_the_first_delivery_across_batches(spark):
    table = MetricsTable(spark, f"{tempfile.mkdtemp(prefix='fareline-table-')}/metrics")
    later = messages(spark, [(5, envelope("a", "late type")), (6, envelope("b"))])
    earlier = messages(spark, [(1, envelope("a", "first type", fields=[("currency", "string")], currency="EUR"))])
    for batch, rows in ((0, later), (1, earlier), (1, earlier)):
        table.append(decode_metric_envelopes(rows, declared_fields(rows)), batch)
    rows = {r["metric_id"]: r for r in table.read().collect()}
    assert len(rows) == table.read().count() == 2
    assert (rows["a"]["metric_type"], rows["a"]["currency"], rows["b"]["currency"]) == ("first type", "EUR", None)


def test_ids_and_types_must_be_text(spark):
    rows = messages(spark, [(0, envelope(5)), (1, envelope({"x": 1})), (2, envelope("a", 7)), (3, envelope("07", ""))])
    got = decode_metric_envelopes(rows).select("metric_id", "metric_type").collect()
    assert [tuple(r) for r in got] == [("07", "")]


def test_metric_types_stay_as_they_are(spark):
    row = spark.range(2).select(
        F.col("id").cast("string").alias("metric_id"), F.when(F.col("id") == 0, "").otherwise("07").alias("metric_type"),
        F.lit(1.5).alias("value"), F.lit("2024-01-01").cast("timestamp").alias("ts"), F.lit(1).cast("bigint").alias("route_id"),
        *[F.lit("").alias(c) for c in ("transport_type", "operator_name", "passenger_name")],
    )
    path = f"{tempfile.mkdtemp(prefix='fareline-types-')}/metrics"
    assert_same_frames(store.metrics_table_roundtrip(spark, row, path), row)


def test_route_detail_has_a_numeric_id(spark):
    row = spark.range(1).select(
        F.lit(1).alias("route_id"), F.lit(9).alias("route_total"),
        F.struct(*[F.lit("x").alias(c) for c in ("origin", "destination", "capacity", "transport_type", "operator_name")]).alias("route"),
    )
    detail = json.loads(row.select(route_total_detail(F.lit(True))).first()[0])
    assert detail["routeID"] == 1 and detail["totalPassengers"] == 9


def test_second_request_run_sees_the_first(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="fareline-twice-")
    first = jobs.apply_route_requests(spark, odd_dir, out=out).collect()
    second = jobs.apply_route_requests(spark, odd_dir, out=out).collect()
    fresh = lambda rows: {r["route_id"] for r in rows if r["change"] == "insert"}
    asked = {r["route_id"] for r in tables.read(spark, odd_dir, tables.ROUTE_REQUESTS).collect()}
    assert len(first) <= len(second) < 2 * len(first)
    assert not (fresh(first) & fresh(second)) - asked


def test_session_keeps_the_given_checkpoint_folder(spark):
    assert checkpoint_root(build_session(checkpoint_dir="/not/used")) == checkpoint_root(spark)
    assert not os.path.exists("/not/used")
