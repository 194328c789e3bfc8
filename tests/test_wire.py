"""Encoders and decoders: exact round trips, tolerant decoding, and the
metrics table sink's once-per-id appends.  The message texts are made up for the tests."""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from fareline import schemas, tables
from fareline.plans import routes, store
from fareline.sources import results_topic, route_topic, trip_topic
from fareline.sources.metrics_table import MetricsTable

from conftest import assert_same_frames


def test_trip_encode_decode_round_trip(spark, odd_dir):
    trips = tables.trips(spark, odd_dir)
    encoded = trip_topic.encode_trips(trips)
    assert encoded.where(F.col("key").isNull() != F.col("value").contains('"routeId":null')).count() == 0
    messages = encoded.select("key", "value", "timestamp", F.lit(0).alias("partition"), F.col("seq").alias("offset"))
    back = trip_topic.decoded_trips(messages).select(
        *[f.name for f in schemas.TRIP_FIELDS], F.col("ts"), F.col("offset").alias("seq")
    )
    assert_same_frames(back, trips)


def test_route_encode_decode_round_trip(spark, odd_dir):
    log = tables.route_log(spark, odd_dir)
    encoded = route_topic.encode_routes(log)
    messages = encoded.select("key", "value", "timestamp", F.lit(0).alias("partition"), F.col("seq").alias("offset"))
    back = route_topic.decoded_routes(messages)
    expected = log.withColumn("capacity", F.when(~F.col("deleted"), F.coalesce("capacity", F.lit(0))))
    assert_same_frames(back, expected)


def test_envelope_round_trip(spark, odd_dir):
    rows = tables.read(spark, odd_dir, tables.METRIC_STORE)
    env = results_topic.encode_metric_envelopes(rows)
    sample = json.loads(env.first().value)
    assert [f["field"] for f in sample["schema"]["fields"]][:3] == ["metricid", "metrictype", "value"]
    messages = env.select("key", "value", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"))
    back = results_topic.decode_metric_envelopes(messages).drop("unit", "partition", "offset")
    expected = rows.select(
        "metric_id", "metric_type", "value", F.date_trunc("second", "ts").alias("ts"),
        F.coalesce("route_id", F.lit(0).cast("long")).alias("route_id"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ["transport_type", "operator_name", "passenger_name"]],
    )
    assert_same_frames(back, expected)


def test_decoders_tolerate_bad_messages(spark):
    when = datetime(2024, 1, 1, 8, 0)
    bad = ['{"tripId": "t1", "routeId": "R-7", "capacity": "12", "currentPassengers": 3.9, "extra": 1}',
           '[]', 'null', '', '{"tripId": "t2"', None]
    msgs = spark.createDataFrame([("1", v, when, 0, i) for i, v in enumerate(bad)], schemas.MESSAGE)
    good = trip_topic.decoded_trips(msgs).collect()
    assert [(r.trip_id, r.route_id, r.capacity, r.current_passengers) for r in good] == [("t1", None, 12, 3)]
    assert trip_topic.rejected_trip_messages(msgs).count() == 5
    route_msgs = spark.createDataFrame(
        [("5", None, when, 0, 0), ("x", '{"id": 1}', when, 0, 1), (None, '{"id": 2}', when, 0, 2), ("6", "{}", when, 0, 3)],
        schemas.MESSAGE,
    )
    decoded = route_topic.decoded_routes(route_msgs).orderBy("seq").collect()
    assert [(r.route_id, r.deleted, r.capacity) for r in decoded] == [(5, True, None), (6, False, 0)]
    assert route_topic.rejected_route_messages(route_msgs).count() == 2


def test_metrics_table_appends_each_id_once(spark, odd_dir):
    rows = tables.read(spark, odd_dir, tables.METRIC_STORE)
    path = f"{tempfile.mkdtemp(prefix='fareline-metrics-')}/metrics"
    first = store.metrics_table_roundtrip(spark, rows, path)
    assert_same_frames(first, rows)
    again = store.metrics_table_roundtrip(spark, rows, path)
    assert again.count() == rows.count()
    assert MetricsTable(spark, f"{path}-none").read() is None


def test_results_sink_is_idempotent(spark, odd_dir):
    messages = tables.read(spark, odd_dir, tables.RESULT_MESSAGES)
    path = f"{tempfile.mkdtemp(prefix='fareline-results-')}/metrics"
    once = store.results_to_metrics_table(spark, messages, path).count()
    twice = store.results_to_metrics_table(spark, messages, path)
    assert twice.count() == once
    assert twice.select("metric_id").distinct().count() == once
    assert "unit" in twice.columns


def test_route_requests_outcome(spark, odd_dir):
    requests = tables.read(spark, odd_dir, tables.ROUTE_REQUESTS)
    log = tables.route_log(spark, odd_dir)
    outcome = routes.apply_route_requests(requests, log)
    n_written, n_rejected = outcome.written.count(), outcome.rejected.count()
    assert n_written + n_rejected == requests.count()
    assert outcome.log.count() == log.count() + n_written
    assert outcome.new_log_rows.select("seq").distinct().count() == n_written
    max_seq = log.agg(F.max("seq")).first()[0]
    assert outcome.new_log_rows.agg(F.min("seq")).first()[0] == max_seq + 1
    assert outcome.update_feed.join(outcome.new_log_rows, "seq", "left_anti").count() == 0
    assert set(r.reason for r in outcome.rejected.select("reason").distinct().collect()) <= {
        "missing_id", "unknown_route", "deleted", "unknown_action"}
    assert outcome.current.count() > 0


def test_kafka_rows_map_to_messages(spark):
    from fareline.sources.kafka import record_order, topic_messages

    when = datetime(2024, 1, 1, 8, 0)
    # made-up trip message for the test
    raw = spark.createDataFrame([(b"1", b'{"tripId": "t1", "routeId": 1}', when, 2, 7)],
                                "key binary, value binary, timestamp timestamp, partition int, offset long")
    msgs = topic_messages(raw)
    assert msgs.schema == schemas.MESSAGE
    assert trip_topic.decoded_trips(msgs).first().route_id == 1
    assert record_order(msgs).first().seq == 2 * (1 << 40) + 7


def test_route_request_jobs_write_their_outputs(spark, odd_dir):
    from fareline import jobs

    out = tempfile.mkdtemp(prefix="fareline-requests-")
    written = jobs.apply_route_requests(spark, odd_dir, out=out)
    n = written.count()
    assert spark.read.parquet(f"{out}/route_log_additions").count() == n
    assert spark.read.parquet(f"{out}/published_routes").where(F.col("value").isNull()).count() == 0
    assert spark.read.parquet(f"{out}/rejected").count() + n == tables.read(spark, odd_dir, tables.ROUTE_REQUESTS).count()
    feed = spark.read.parquet(f"{out}/update_feed")
    assert feed.join(spark.read.parquet(f"{out}/route_log_additions"), "seq", "left_anti").count() == 0
    assert spark.read.parquet(f"{out}/route_table").count() > 0
    out2 = tempfile.mkdtemp(prefix="fareline-updates-")
    decided = jobs.update_routes(spark, odd_dir, out=out2)
    assert spark.read.parquet(f"{out2}/route_log_additions").count() == decided.where("accepted").count()
    assert spark.read.parquet(f"{out2}/rejected").count() == decided.where("not accepted").count()


def test_decode_jobs_quarantine_what_they_reject(spark, odd_dir):
    from fareline import jobs
    from fareline.session import checkpoint_root

    decoded = jobs.decode_trips(spark, odd_dir)
    messages = tables.read(spark, odd_dir, tables.TRIP_MESSAGES)
    runs = spark.read.parquet(f"{checkpoint_root(spark)}/fareline/decode_trips/*/quarantine")
    assert runs.count() >= messages.count() - decoded.count()
    rejected = trip_topic.rejected_trip_messages(messages)
    assert decoded.count() + rejected.count() == messages.count()
    for row in rejected.select("value").collect():
        try:
            parsed = json.loads(row.value)
        except (TypeError, ValueError):
            continue
        assert not isinstance(parsed, dict), row.value


def test_text_after_the_object_is_rejected(spark):
    from fareline.sources.json_fields import is_object

    # made-up texts, each beside whether it is one JSON object
    texts = [('{"a":1}] {"b":2}', False), ('{"a":1}]', False), ('{"a":[1,2]}', True), ('{"a":"]"} ', True), ('{"a":1},{"b":2}', False),
             ('{"a":"x]"}]', False), ('[{"a":1}]', False), ('{"a":[{"b":"]}"}]}', True), ('{}', True), ('{"a":1}]{}', False)]
    rows = spark.createDataFrame(texts, "value string, good boolean").select("value", "good", is_object(F.col("value")).alias("found"))
    assert [r.value for r in rows.collect() if bool(r.found) != r.good] == []


def test_declared_fields_may_change_their_type(spark):
    def message(k, kind, value):  # made up: an envelope that declares a field of its own
        fields = [{"field": "delay", "type": kind}]
        payload = {"metricid": f"id{k}", "metrictype": "M", "value": 1.0, "timestamp": "2024-01-01 08:00:00", "delay": value}
        return None, json.dumps({"schema": {"fields": fields}, "payload": payload}), datetime(2024, 1, 1), 0, k

    big, path = 1 << 40, f"{tempfile.mkdtemp(prefix='fareline-types-')}/metrics"
    batches = [[message(1, "int32", 5)], [message(2, "int64", big), message(3, "int32", 7)], [message(4, "double", 0.5)]]
    want, kinds = {}, ["int", "bigint", "double"]
    for batch, kind in zip(batches, kinds):
        table = store.results_to_metrics_table(spark, spark.createDataFrame(batch, schemas.MESSAGE), path)
        want |= {f"id{m[4]}": json.loads(m[1])["payload"]["delay"] for m in batch}
        assert dict(table.dtypes)["delay"] == kind
        assert {r.metric_id: r.delay for r in table.collect()} == want
    table = store.results_to_metrics_table(spark, spark.createDataFrame([message(5, "string", "late")], schemas.MESSAGE), path)
    assert {r.delay for r in table.collect()} == {"5", "7", str(big), "0.5", "late"}


def test_lookup_in_the_metrics_table_skips_files_without_the_id(spark):
    table = MetricsTable(spark, f"{tempfile.mkdtemp(prefix='fareline-lookup-')}/metrics")
    ids = [str(uuid.UUID(int=n * 2**90)) for n in range(1000)]
    for part in (ids[::2], ids[1::2]):  # both files span the same range of ids
        rows = [(i.upper(), "TotalPassengersPerRoute", 1.0, datetime(2024, 5, 1), 1, "", "", "") for i in part]
        table.append(spark.createDataFrame(rows, schemas.METRIC).coalesce(1))
    assert [r.metric_id for r in table.read(ids[501]).collect()] == [ids[501].upper()]
    assert table.read(str(uuid.UUID(int=5))).count() == 0
    found = spark.read.parquet(table.path).where(F.col("id_key") == ids[501])
    assert found.count() == 1
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 500
