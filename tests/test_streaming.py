"""Streams equal their batch plans whatever the split into micro-batches,
and a stream stopped midway resumes from its checkpoint without loss or
double counting."""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline import jobs, tables
from fareline import schemas as S
from fareline.plans import metric_rows, metrics
from fareline.sources import trip_topic
from fareline.streaming import jobs as stream_jobs
from fareline.streaming import live, sinks
from fareline.streaming import queries as Q
from fareline.streaming.hourly import HOUR_SECONDS, HourlySummary
from fareline.streaming.tree import SummaryTree

from conftest import assert_same_frames

PARTS = 3


def split_tables(source_dir: str, target_dir: str, names: list[str], parts: int = PARTS, only: int | None = None) -> None:
    """Copy tables as ``parts`` files each, in arrival order, with rising file times."""
    for name in names:
        t = pq.read_table(tables.table_path(source_dir, name))
        order = "seq" if "seq" in t.column_names else "offset"
        t = t.sort_by([(order, "ascending")])
        n = t.num_rows
        for i in range(parts if only is None else only):
            piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
            path = os.path.join(target_dir, f"{name}-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(piece, path)
                stamp = time.time() + i
                os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def split_dir(odd_dir):
    target = tempfile.mkdtemp(prefix="fareline-split-")
    split_tables(odd_dir, target, [tables.TRIPS, tables.ROUTES, tables.TRIP_MESSAGES, tables.ROUTE_MESSAGES, tables.RESULT_MESSAGES])
    return target


SAME_AS_BATCH = [
    ("stream_available_seats", "available_seats_per_route"),
    ("stream_current_routes", "current_routes"),
    ("stream_average_passengers", "average_passengers_per_transport_type"),
    ("stream_total_passengers_for_all_trips", "total_passengers_for_all_trips"),
    ("stream_total_seating_capacity", "total_seating_capacity"),
    ("stream_total_occupancy_percentage", "total_occupancy_percentage"),
    ("stream_current_occupancy_percentage", "current_occupancy_percentage"),
    ("stream_max_occupancy", "operator_with_max_occupancy"),
    ("stream_passenger_with_most_trips", "passenger_with_most_trips"),
    ("stream_transport_type_passengers", "transport_type_with_max_passengers"),
    ("stream_least_occupied_transport_type", "least_occupied_transport_type_last_hour"),
    ("stream_occupancy_per_trip", "occupancy_percentage_per_trip"),
    ("stream_route_totals", "total_passengers_per_route"),
    ("stream_least_occupied_route", "least_occupied_route_per_transport_type"),
    ("stream_route_update_feed", "route_update_feed"),
    ("stream_decode_trips", "decode_trips"),
    ("stream_decode_routes", "decode_routes"),
    ("stream_metrics_table_sink", "results_to_metrics_table"),
]


@pytest.mark.parametrize("stream_name,batch_name", SAME_AS_BATCH)
def test_stream_equals_batch(spark, split_dir, odd_dir, stream_name, batch_name):
    got = getattr(stream_jobs, stream_name)(spark, split_dir, max_files=1)
    assert_same_frames(got, getattr(jobs, batch_name)(spark, odd_dir))


@pytest.mark.parametrize("stream_name,batch_name", SAME_AS_BATCH)
def test_stream_resumes_after_restart(spark, odd_dir, stream_name, batch_name):
    target = tempfile.mkdtemp(prefix="fareline-restart-")
    folder = tempfile.mkdtemp(prefix="fareline-restart-state-")
    names = [tables.TRIPS, tables.ROUTES, tables.TRIP_MESSAGES, tables.ROUTE_MESSAGES, tables.RESULT_MESSAGES]
    run = getattr(stream_jobs, stream_name)
    split_tables(odd_dir, target, names, only=1)
    run(spark, target, folder=folder, max_files=1)
    split_tables(odd_dir, target, names)
    got = run(spark, target, folder=folder, max_files=1)
    assert_same_frames(got, getattr(jobs, batch_name)(spark, odd_dir))


def test_busiest_type_and_hour_without_late_trips(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="fareline-in-time-")
    trips = pq.read_table(tables.table_path(odd_dir, tables.TRIPS)).sort_by([("ts", "ascending")])
    for i in range(PARTS):
        path = os.path.join(target, f"{tables.TRIPS}-{i:03d}.parquet")
        pq.write_table(trips.slice(i * len(trips) // PARTS, (i + 1) * len(trips) // PARTS - i * len(trips) // PARTS), path)
        os.utime(path, (time.time() + i, time.time() + i))
    got = stream_jobs.stream_most_used_transport_type(spark, target, max_files=1)
    assert_same_frames(got, jobs.most_used_transport_type_last_hour(spark, odd_dir))


def test_folded_log_reads_like_the_whole_log(spark, split_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    for stream, batch in [
        (stream_jobs.stream_average_passengers, jobs.average_passengers_per_transport_type),
        (stream_jobs.stream_route_totals, jobs.total_passengers_per_route),
    ]:
        folder = tempfile.mkdtemp(prefix="fareline-folded-")
        got = stream(spark, split_dir, folder=folder, max_files=1)
        assert any("-folded" in name for name in os.listdir(folder))
        assert_same_frames(got, batch(spark, odd_dir))


def test_messages_reach_the_metrics_table(spark, split_dir, odd_dir):
    stored = stream_jobs.stream_messages_to_metrics_table(spark, split_dir, max_files=1).toPandas()
    trips, log = jobs.decode_trips(spark, odd_dir), jobs.decode_routes(spark, odd_dir)
    mean = stored[stored.metric_type == S.AVERAGE_PASSENGERS_PER_TYPE]
    # a row for each change; the last one seen of each type is the mean over all messages
    for row in metrics.average_passengers_per_transport_type(trips).collect():
        values = mean[mean.transport_type == row.transport_type].value
        assert row.average_passengers is None or any(abs(values - row.average_passengers) < 1e-9)
    totals = stored[stored.metric_type == S.TOTAL_PASSENGERS_FOR_ALL_TRIPS]
    for row in metrics.total_passengers_for_all_trips(trips).collect():
        assert (row.total_passengers or 0) in set(totals[totals.route_id == row.route_id].value)
    capacity = stored[stored.metric_type == S.TOTAL_SEATING_CAPACITY].value
    assert capacity.max() == metrics.total_seating_capacity(log).first().total_capacity


@pytest.mark.parametrize("max_files", [None, 1])
def test_messages_bring_all_metrics_to_the_table(spark, split_dir, odd_dir, max_files):
    stored = stream_jobs.stream_messages_to_metrics_table(spark, split_dir, max_files=max_files).toPandas()
    trips, log = trip_topic.as_trip_records(jobs.decode_trips(spark, odd_dir)), jobs.decode_routes(spark, odd_dir)
    final = metric_rows.all_metrics(trips, log).dropna(subset=["value"])
    final = final.dropDuplicates(["metric_id"]).toPandas()  # a message delivered twice gives one row

    def values(df, metric_type):
        rows = df[df.metric_type == metric_type]
        # the final per-route-id sums name no route
        routes = rows.route_id * (metric_type != S.TOTAL_PASSENGERS_FOR_ALL_TRIPS)
        return sorted(zip(routes, rows.transport_type, rows.passenger_name, rows.value.round(6)))

    assert final.metric_type.nunique() == 13
    for metric_type in final.metric_type.unique():
        got, want = values(stored, metric_type), values(final, metric_type)
        if max_files is None:  # one micro-batch publishes each value once
            assert got == want, metric_type
        else:
            assert set(want) <= set(got), metric_type


def newest_from_messages(trips, log):
    """What the live path should hold in the end, from the batch plans over the decoded messages."""
    shown = [S.AVERAGE_PASSENGERS_PER_TYPE, S.TOTAL_SEATING_CAPACITY, S.TOTAL_OCCUPANCY_PERCENTAGE, S.TOTAL_PASSENGERS_PER_ROUTE]
    return metric_rows.all_metrics(trips, log).where(F.col("metric_type").isin(shown)).select(
        "metric_type", "route_id", "transport_type", "value")


def test_live_path_holds_the_newest_values_across_a_restart(spark, odd_dir):
    target, folder = tempfile.mkdtemp(prefix="fareline-live-"), tempfile.mkdtemp(prefix="fareline-live-state-")
    names = [tables.TRIP_MESSAGES, tables.ROUTE_MESSAGES]
    split_tables(odd_dir, target, names, only=1)
    stream_jobs.stream_topics_to_metrics_table(spark, target, folder=folder, max_files=1)
    split_tables(odd_dir, target, names)
    got = stream_jobs.stream_topics_to_metrics_table(spark, target, folder=folder, max_files=1)
    trips, log = trip_topic.as_trip_records(jobs.decode_trips(spark, odd_dir)), jobs.decode_routes(spark, odd_dir)
    assert_same_frames(got, newest_from_messages(trips, log))


def test_late_messages_correct_the_metrics_table(spark):
    """A late trip lowers a mean, and a late delete takes away the only trips that had found their route."""
    at = lambda minute: datetime(2024, 1, 1, 8, minute)
    trip = lambda route, people: json.dumps({"routeId": route, "transportType": "Bus", "capacity": 10, "currentPassengers": people})
    route = json.dumps({"capacity": 20, "transportType": "Bus"})
    target = tempfile.mkdtemp(prefix="fareline-corrections-")
    # made-up messages: (table, file, rows of key, value, timestamp, partition, offset)
    for name, rows in [
        (f"{tables.ROUTE_MESSAGES}-0", [("1", route, at(0), 0, 0), ("2", route, at(0), 0, 1)]),
        (f"{tables.TRIP_MESSAGES}-0", [("1", trip(1, 6), at(10), 0, 0), ("2", trip(2, 4), at(10), 0, 1)]),
        (f"{tables.ROUTE_MESSAGES}-1", [("2", None, at(5), 0, 2)]),
        (f"{tables.TRIP_MESSAGES}-1", [("1", trip(1, 2), at(1), 0, 2)]),
    ]:
        path = f"{target}/{name}.parquet"
        spark.createDataFrame(rows, S.MESSAGE).coalesce(1).write.parquet(path)
        for file in [path, *(os.path.join(path, f) for f in os.listdir(path))]:
            os.utime(file, (time.time() + int(name[-1]), time.time() + int(name[-1])))
    got = stream_jobs.stream_topics_to_metrics_table(spark, target, max_files=1).collect()
    assert {tuple(r) for r in got} == {
        (S.AVERAGE_PASSENGERS_PER_TYPE, 0, "Bus", 4.0), (S.TOTAL_SEATING_CAPACITY, 0, "", 40.0),
        (S.TOTAL_OCCUPANCY_PERCENTAGE, 0, "", 30.0), (S.TOTAL_PASSENGERS_PER_ROUTE, 1, "Bus", 8.0)}


def test_hourly_late_data_within_bounds(spark, split_dir, odd_dir):
    got = stream_jobs.stream_hourly_late_data(spark, split_dir, max_files=1).toPandas()
    full = jobs.hourly_trips_by_type(spark, odd_dir).toPandas()
    trips = tables.trips(spark, odd_dir).select("ts", "seq", "transport_type").toPandas().sort_values("seq", kind="stable")
    # lower rule: a trip is dropped when its hour's end plus 23 hours is at or
    # before the latest time of the trips that arrived before it
    seen_before = trips["ts"].cummax().shift(1)
    hour_end = trips["ts"].dt.floor("h") + pd.Timedelta(hours=1)
    kept = trips[~(hour_end + pd.Timedelta(hours=23) <= seen_before) & trips["transport_type"].notna()]
    lower = kept.assign(window_start=kept["ts"].dt.floor("h")).groupby(["window_start", "transport_type"]).size().rename("lo")
    merged = full.merge(got, on=["window_start", "transport_type"], how="left", suffixes=("_all", "_kept"))
    merged = merged.merge(lower.reset_index(), on=["window_start", "transport_type"], how="left")
    counted = merged["trip_count_kept"].fillna(0)
    assert (counted <= merged["trip_count_all"]).all()
    assert (counted >= merged["lo"].fillna(0)).all()


def test_all_metrics_stream_agrees_with_batch(spark, split_dir, odd_dir):
    # the busiest hour may drop trips more than 23 hours late, so only the others must agree exactly
    late_tolerant = [S.MOST_USED_TYPE_LAST_HOUR]
    cols = ["metric_type", "value", "route_id", "transport_type", "operator_name", "passenger_name"]
    got = stream_jobs.stream_all_metrics(spark, split_dir, max_files=1)
    assert got.select("metric_type").distinct().count() == 13
    exact = ~F.col("metric_type").isin(late_tolerant)
    assert_same_frames(got.where(exact).select(*cols), jobs.all_metrics(spark, odd_dir).where(exact).select(*cols))


def test_late_trips_against_stream_time(spark):
    """Stream time reaches 01-02 08:30; then trips of 01-01 08:20 and 09:05
    arrive.  The 09:05 hour is still open and must be counted; the 08:20 hour
    ended more than 23 hours before and may be dropped (Spark filters late
    rows with the previous batch's watermark, so here it is still counted)."""
    import pyarrow as pa

    from fareline import schemas

    target = tempfile.mkdtemp(prefix="fareline-late-")
    rows = [
        [("a", 1, None, None, "Bus", "Op", 10, 1, "P", pd.Timestamp("2024-01-02 08:30", tz="UTC"), 1)],
        [("b", 1, None, None, "Bus", "Op", 10, 1, "P", pd.Timestamp("2024-01-01 08:20", tz="UTC"), 2),
         ("c", 1, None, None, "Bus", "Op", 10, 1, "P", pd.Timestamp("2024-01-01 09:05", tz="UTC"), 3)],
    ]
    names = [f.name for f in schemas.TRIP.fields]
    for i, part in enumerate(rows):
        table = pa.Table.from_pandas(pd.DataFrame(part, columns=names), preserve_index=False)
        table = table.cast(pa.schema([
            ("trip_id", pa.string()), ("route_id", pa.int64()), ("origin", pa.string()), ("destination", pa.string()),
            ("transport_type", pa.string()), ("operator_name", pa.string()), ("capacity", pa.int32()),
            ("current_passengers", pa.int32()), ("passenger_name", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
            ("seq", pa.int64())]))
        path = os.path.join(target, f"{tables.TRIPS}-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (time.time() + i, time.time() + i))
    got = stream_jobs.stream_hourly_late_data(spark, target, max_files=1).orderBy("window_start").collect()
    counted = {(r.window_start.day, r.window_start.hour): r.trip_count for r in got}
    assert counted[(1, 9)] == 1 and counted[(2, 8)] == 1
    assert counted.get((1, 8), 0) <= 1


def test_hours_absorb_records_in_order_without_reading_them_again(spark, odd_dir):
    """Batches in order are summed up once; a late record makes its hour be read again; a repeated batch changes nothing."""
    records = Q.ordered_records(tables.read(spark, odd_dir, tables.TRIPS), tables.read(spark, odd_dir, tables.ROUTES)).cache()
    (start,) = records.where(F.col("deleted").isNull()).groupBy(F.date_trunc("day", "ts").alias("day")).count().orderBy(
        F.desc("count"), "day").first()[:1]
    day = records.where(F.date_trunc("day", "ts") == F.lit(start)).cache()
    times = [t for (t,) in day.select("ts").distinct().orderBy("ts").collect()]
    cuts = [times[i * len(times) // 4] for i in range(4)] + [None]
    pieces = [day.where((F.col("ts") >= a) & (F.col("ts") < b if b else F.lit(True))) for a, b in zip(cuts, cuts[1:])]
    read = []

    def counted(rows, seconds):
        read.append(rows.count())
        return live.time_summaries(rows, seconds)

    tree = SummaryTree(spark, tempfile.mkdtemp(prefix="fareline-tree-"), counted, live.wider_summaries)
    late = pieces.pop(2)
    for batch_id, piece in enumerate(pieces):
        tree(piece, batch_id)
    assert sum(read) == sum(p.count() for p in pieces)
    for _ in range(2):
        tree(late, len(pieces))
        assert late.count() <= read[-1] < day.count()
        assert_same_frames(live.ordered_values(tree.current()), live.ordered_values(live.time_summaries(day, 3600)))


def test_small_batches_of_one_hour_are_not_read_over_and_over(spark, monkeypatch):
    """Made-up trips of one hour in 12 batches, a late one among them, with a restart and folded logs."""
    monkeypatch.setattr(sinks, "FOLD_EVERY", 5)
    trips = spark.range(600).select(
        F.concat(F.lit("type "), F.col("id") % 2).alias("transport_type"), F.timestamp_seconds(F.col("id") * 5).alias("ts"),
        F.col("id").alias("seq"), F.lit(20).alias("capacity"), (F.col("id") * 7 % 31 - 12).cast("int").alias("current_passengers"),
    )
    batch = F.when(F.col("seq") == 10, 9).otherwise(F.floor(F.col("seq") / 50))
    read, folder = [], tempfile.mkdtemp(prefix="fareline-hour-")

    def lows(rows):
        read.append(rows.count())
        return metrics.lowest_occupancy_sums(rows).withColumn("bucket", F.lit(0).cast("long"))

    def peaks(rows):
        return metrics.type_buckets(rows, HOUR_SECONDS)

    jobs_of_hour = [HourlySummary(spark, f"{folder}/{f.__name__}", f) for f in (lows, peaks)]
    for batch_id in range(12):
        if batch_id == 6:
            jobs_of_hour = [HourlySummary(spark, job.folder, job.summarise) for job in jobs_of_hour]
        for job in jobs_of_hour:
            job(trips.where(batch == batch_id), batch_id)
    # 600 records: all once, the hour's earlier ones again when it doubles, after the restart, and for the late record
    assert sum(read) < 3 * 600 and min(read[6:]) == 50
    low, peak = (job.current() for job in jobs_of_hour)
    assert_same_frames(metrics.lowest_of_all(metrics.chained_lows(low)), metrics.least_occupied_transport_type_last_hour(trips))
    assert_same_frames(metrics.peak_per_type(peak), metrics.transport_type_with_max_passengers(trips))
