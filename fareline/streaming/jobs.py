"""Streaming jobs over tables read as streams.

Each job reads its tables with ``readStream`` (new files become new
micro-batches), runs one query with a checkpoint in ``folder`` and returns
the current result as a batch DataFrame read back from its sink.  Running a
job again with the same ``folder`` resumes from the checkpoint: input already
committed is not read again, and a batch replayed after a failure overwrites
its own output.  The default trigger processes what is available and stops;
pass ``trigger={"processingTime": "1 second"}`` and ``wait=False`` to keep it
running.  The result is then what its sink holds so far, empty at first; the
running queries, named by their folders, are in ``spark.streams.active``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline import tables
from fareline.operators.scan import time_bucket
from fareline.plans import metric_rows, metrics, routes, store
from fareline.plans.segments import BUCKET, route_events, route_segments
from fareline.session import run_folder
from fareline.sources import route_topic, trip_topic
from fareline.sources.metrics_table import MetricsTable
from fareline.sources.results_topic import declared_fields, decode_metric_envelopes, encode_metric_envelopes
from fareline.streaming import live
from fareline.streaming import queries as Q
from fareline.streaming.hourly import HOUR_SECONDS, HourlySummary
from fareline.streaming.sinks import (
    BATCH, batch_folder, changelog_writer, corrected_sums, latest_per_key, leader_writer, read_batches, write_batch,
)

DEFAULT_TRIGGER = {"availableNow": True}

METRICS_TABLE = (
    "metric_id string, metric_type string, value double, ts timestamp, route_id bigint, "
    "transport_type string, operator_name string, passenger_name string, unit string"
)


def _start(df: DataFrame, folder: str, mode: str, sink: Callable | str, trigger: dict | None, wait: bool):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/checkpoint")
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.queryName(folder.rstrip("/")).trigger(**(trigger or DEFAULT_TRIGGER)).start()
    if wait:
        query.awaitTermination()
    return query


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def _newest(stored: DataFrame | None) -> DataFrame | None:
    """The rows of the latest batch."""
    return None if stored is None else stored.where(F.col(BATCH) == stored.agg(F.max(BATCH)).scalar()).drop(BATCH)


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], tables.SCHEMAS[table])


def _folder(spark: SparkSession, name: str, folder: str | None) -> str:
    return folder or run_folder(spark, name)


def _trips(spark, tables_dir, max_files):
    return tables.read_stream(spark, tables_dir, tables.TRIPS, max_files)


def _routes(spark, tables_dir, max_files):
    return tables.read_stream(spark, tables_dir, tables.ROUTES, max_files)


# Keyed aggregates in Spark state ----------------------------------------------------------------------------------


def _latest_routes(spark, tables_dir, name, folder, trigger, wait, max_files) -> DataFrame | None:
    folder = _folder(spark, name, folder)
    _start(Q.latest_route_rows(_routes(spark, tables_dir, max_files)), folder, "update", changelog_writer(spark, f"{folder}/changelog", ["route_id"]), trigger, wait)
    return latest_per_key(spark, f"{folder}/changelog", ["route_id"])


def stream_available_seats(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Latest capacity of every route not deleted, kept by a streaming max per route."""
    latest = _latest_routes(spark, tables_dir, "stream_available_seats", folder, trigger, wait, max_files)
    schema = "route_id bigint, transport_type string, capacity int"
    if latest is None:
        return _or_empty(spark, None, schema)
    return latest.where(~F.col("latest.deleted")).select(
        "route_id", F.col("latest.transport_type").alias("transport_type"), F.coalesce("latest.capacity", F.lit(0)).alias("capacity")
    )


def stream_current_routes(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The route table upserted by route id from the change stream; deletes remove."""
    latest = _latest_routes(spark, tables_dir, "stream_current_routes", folder, trigger, wait, max_files)
    if latest is None:
        return _or_empty(spark, None, "route_id bigint, origin string, destination string, capacity int, transport_type string, operator_name string, ts timestamp")
    return latest.where(~F.col("latest.deleted")).select(
        "route_id",
        F.col("latest.origin").alias("origin"),
        F.col("latest.destination").alias("destination"),
        F.coalesce("latest.capacity", F.lit(0)).alias("capacity"),
        F.col("latest.transport_type").alias("transport_type"),
        F.col("latest.operator_name").alias("operator_name"),
        F.col("latest.ts").alias("ts"),
    )


def _keyed(spark, name, folder, stream_df, keys, trigger, wait, schema):
    folder = _folder(spark, name, folder)
    _start(stream_df, folder, "update", changelog_writer(spark, f"{folder}/changelog", keys), trigger, wait)
    return _or_empty(spark, latest_per_key(spark, f"{folder}/changelog", keys), schema)


def stream_average_passengers(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Mean passengers per trip type, one correct row per type after every batch."""
    return _keyed(spark, "stream_average_passengers", folder, Q.average_passengers(_trips(spark, tables_dir, max_files)),
                  ["transport_type"], trigger, wait, "transport_type string, average_passengers double")


def stream_total_passengers_for_all_trips(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Passenger totals per route id of the trip stream."""
    return _keyed(spark, "stream_total_passengers_for_all_trips", folder, Q.passengers_per_route_id(_trips(spark, tables_dir, max_files)),
                  ["route_id"], trigger, wait, "route_id bigint, total_passengers bigint")


def stream_hourly_late_data(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Trips per type per clock hour; trips more than 23 hours behind stream time may be dropped."""
    return _keyed(spark, "stream_hourly_late_data", folder, Q.hourly_counts(_trips(spark, tables_dir, max_files)),
                  ["window_start", "transport_type"], trigger, wait,
                  "window_start timestamp, transport_type string, window_end timestamp, trip_count bigint").select(
        "window_start", "window_end", "transport_type", "trip_count"
    )


# Keyless aggregates -------------------------------------------------------------------------------------------------


def stream_total_seating_capacity(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Capacity over every non-delete route record received; no row before one exists."""
    out = _keyed(spark, "stream_total_seating_capacity", folder, Q.seating_capacity(_routes(spark, tables_dir, max_files)),
                 [], trigger, wait, "total_capacity bigint, n bigint")
    return out.where(F.col("n") > 0).select("total_capacity")


def stream_total_occupancy_percentage(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Passengers over capacity records, once both streams have delivered rows."""
    totals = Q.occupancy_totals(_trips(spark, tables_dir, max_files), _routes(spark, tables_dir, max_files))
    out = _keyed(spark, "stream_total_occupancy_percentage", folder, totals, [], trigger, wait,
                 "s bigint, c bigint, n_trips bigint, n_routes bigint")
    pct = F.when(F.col("c") > 0, F.lit(100.0) * F.col("s") / F.col("c")).otherwise(F.lit(0.0))
    return out.where((F.col("n_trips") > 0) & (F.col("n_routes") > 0)).select(pct.alias("occupancy_percentage"))


def stream_current_occupancy_percentage(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """All passengers so far over the seats of the routes as they now stand.  An updated route replaces its old seats,
    a deleted one takes them out.  No row before both streams have delivered."""
    folder = _folder(spark, "stream_current_occupancy_percentage", folder)
    rows = Q.passengers_and_routes(_trips(spark, tables_dir, max_files), _routes(spark, tables_dir, max_files))
    is_route = F.col("latest").isNotNull()
    contributions = {
        "passengers": F.col("passengers"),
        "seats": F.when(~F.col("latest.deleted"), F.col("latest.capacity")),
        "trips_seen": F.when(~is_route, 1),
        "routes_seen": F.when(is_route, 1),
    }
    _start(rows, folder, "update", corrected_sums(spark, folder, ["route_id"], contributions), trigger, wait)
    sums = _newest(read_batches(spark, f"{folder}/sums"))
    sums = _or_empty(spark, sums, ", ".join(f"{c} bigint" for c in contributions))
    share = F.when(F.col("seats") > 0, F.lit(100.0) * F.col("passengers") / F.col("seats")).otherwise(F.lit(0.0))
    return sums.where((F.col("trips_seen") > 0) & (F.col("routes_seen") > 0)).select(share.alias("occupancy_percentage"))


def stream_max_occupancy(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Highest single-trip occupancy so far, labelled global once above zero."""
    out = _keyed(spark, "stream_max_occupancy", folder, Q.max_occupancy(_trips(spark, tables_dir, max_files)), [], trigger, wait,
                 "m double, n bigint")
    return out.where(F.col("n") > 0).select(
        F.when(F.col("m") > 0, F.lit("global")).otherwise(F.lit("")).alias("operator_label"),
        F.when(F.col("m") > 0, F.col("m")).otherwise(F.lit(0.0)).alias("max_occupancy"),
    )


# Leaders over an aggregate ------------------------------------------------------------------------------------------


def _leader(spark, folder):
    return _newest(read_batches(spark, f"{folder}/leader"))


def stream_passenger_with_most_trips(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The global passenger leader, stored per batch so it survives restarts."""
    folder = _folder(spark, "stream_passenger_with_most_trips", folder)

    def rank(df):
        return F.struct((-F.col("trip_count")).alias("neg"), F.col("reached"), F.col("passenger_name"))

    _start(Q.trips_per_passenger(_trips(spark, tables_dir, max_files)), folder, "update", leader_writer(spark, folder, rank), trigger, wait)
    return _or_empty(spark, _leader(spark, folder), "passenger_name string, trip_count bigint, reached struct<ts:timestamp,seq:bigint>").select(
        "passenger_name", "trip_count"
    )


def stream_most_used_transport_type(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The busiest (type, clock hour) ever; trips over 23 hours behind stream time may be dropped."""
    folder = _folder(spark, "stream_most_used_transport_type", folder)

    def rank(df):
        return F.struct((-F.col("trip_count")).alias("neg"), F.col("reached"), F.col("transport_type"), F.col("window_start"))

    counts = Q.hourly_counts(_trips(spark, tables_dir, max_files), with_reached=True)
    _start(counts, folder, "update", leader_writer(spark, folder, rank), trigger, wait)
    schema = "window_start timestamp, window_end timestamp, transport_type string, trip_count bigint, reached struct<ts:timestamp,seq:bigint>"
    return _or_empty(spark, _leader(spark, folder), schema).select("transport_type", "window_start", "trip_count")


# Stateless streams ------------------------------------------------------------------------------------------------


def stream_occupancy_per_trip(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Occupancy of each trip as it arrives, appended exactly once by the file sink."""
    folder = _folder(spark, "stream_occupancy_per_trip", folder)
    _start(Q.occupancy_per_trip(_trips(spark, tables_dir, max_files)), folder, "append", f"{folder}/out", trigger, wait)
    schema = Q.occupancy_per_trip(_no_rows(spark, tables.TRIPS)).schema
    return _or_empty(spark, read_batches(spark, f"{folder}/out"), schema)


def _decode_writer(folder: str, decode: Callable, reject: Callable):
    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(reject(batch_df), f"{folder}/quarantine", batch_id)
        write_batch(decode(batch_df), f"{folder}/decoded", batch_id)

    return write


def stream_decode_trips(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Typed trips from the trip topic; undecodable messages go to quarantine and the stream keeps running."""
    folder = _folder(spark, "stream_decode_trips", folder)
    messages = tables.read_stream(spark, tables_dir, tables.TRIP_MESSAGES, max_files)
    _start(messages, folder, "append", _decode_writer(folder, trip_topic.decoded_trips, trip_topic.rejected_trip_messages), trigger, wait)
    schema = trip_topic.decoded_trips(_no_rows(spark, tables.TRIP_MESSAGES)).schema
    return _or_empty(spark, read_batches(spark, f"{folder}/decoded"), schema).drop(BATCH)


def stream_decode_routes(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Typed route change records (deletes included) from the route topic; bad messages go to quarantine."""
    folder = _folder(spark, "stream_decode_routes", folder)
    messages = tables.read_stream(spark, tables_dir, tables.ROUTE_MESSAGES, max_files)
    _start(messages, folder, "append", _decode_writer(folder, route_topic.decoded_routes, route_topic.rejected_route_messages), trigger, wait)
    schema = route_topic.decoded_routes(_no_rows(spark, tables.ROUTE_MESSAGES)).schema
    return _or_empty(spark, read_batches(spark, f"{folder}/decoded"), schema).drop(BATCH)


def stream_metrics_table_sink(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Envelopes from the results stream appended to the metrics table once per metric id."""
    folder = _folder(spark, "stream_metrics_table_sink", folder)
    table = MetricsTable(spark, f"{folder}/metrics")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        table.append(decode_metric_envelopes(batch_df, declared_fields(batch_df)), batch_id)

    messages = tables.read_stream(spark, tables_dir, tables.RESULT_MESSAGES, max_files)
    _start(messages, folder, "append", write, trigger, wait)
    return _or_empty(spark, table.read(), METRICS_TABLE)


def _live_path(spark, tables_dir, folder, trigger, wait, max_files) -> DataFrame:
    """The live path: trip and route messages are decoded, all thirteen metrics kept up to date,
    and their changes published as envelopes on the results topic, from which the metrics table is filled.

    Two queries share the work: one for the metrics that need no record order, one for
    occupancy per trip and the metrics that depend on order.  The table gets a row for
    every total that a micro-batch updated, for every trip, and for every leader, peak,
    per-route total or lowest value that changed.  The topic is the folder ``results``;
    each micro-batch is a partition of its own.  Values carry the time at which they were
    published, so the newest of a series is the one that holds; NaN withdraws a value.
    """
    table = MetricsTable(spark, f"{folder}/metrics")

    def publisher(query: int, name: str) -> Callable[[DataFrame, int], None]:
        def publish(rows: DataFrame, batch_id: int) -> None:
            batch = f"{name}-{batch_id}"
            messages = encode_metric_envelopes(rows).select(
                "key", "value", F.lit(2 * batch_id + query).alias("partition"), F.monotonically_increasing_id().alias("offset")
            )
            write_batch(messages, f"{folder}/results", batch)
            table.append(decode_metric_envelopes(read_batches(spark, batch_folder(f"{folder}/results", batch))), batch)

        return publish

    trips = trip_topic.as_trip_records(trip_topic.decoded_trips(tables.read_stream(spark, tables_dir, tables.TRIP_MESSAGES, max_files)))
    log = route_topic.decoded_routes(tables.read_stream(spark, tables_dir, tables.ROUTE_MESSAGES, max_files))
    sums, ordered = f"{folder}/sums", f"{folder}/ordered"
    queries = [
        _start(Q.running_totals(trips, log), sums, "update", live.totals_writer(spark, sums, publisher(0, "sums")), trigger, False),
        _start(Q.ordered_records(trips, log), ordered, "append", live.ordered_writer(spark, ordered, publisher(1, "ordered")), trigger, False),
    ]
    if wait:
        for query in queries:
            query.awaitTermination()
    return _or_empty(spark, table.read(), METRICS_TABLE)


def stream_messages_to_metrics_table(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The metrics table that trip and route messages fill, all values ever published."""
    return _live_path(spark, tables_dir, _folder(spark, "stream_messages_to_metrics_table", folder), trigger, wait, max_files)


def stream_topics_to_metrics_table(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The dashboard of the live path: from trip and route messages to the values that now hold
    of the means per type, the route totals, all seats and the share of them taken."""
    stored = _live_path(spark, tables_dir, _folder(spark, "stream_topics_to_metrics_table", folder), trigger, wait, max_files)
    shown = (S.AVERAGE_PASSENGERS_PER_TYPE, S.TOTAL_SEATING_CAPACITY, S.TOTAL_OCCUPANCY_PERCENTAGE, S.TOTAL_PASSENGERS_PER_ROUTE)
    newest = store.latest_metrics(stored.where(F.col("metric_type").isin(*shown)))
    return newest.where(~F.isnan("value")).select("metric_type", "route_id", "transport_type", "value")


# Order-dependent values from hourly summaries -----------------------------------------------------------------------


def _hourly(spark, name, folder, stream, summarise, trigger, wait) -> DataFrame:
    job = HourlySummary(spark, _folder(spark, name, folder), summarise)
    _start(stream, job.folder, "append", job, trigger, wait)
    current = job.current()
    return current if current is not None else summarise(spark.createDataFrame([], stream.schema))


def _route_segments(spark, tables_dir, name, folder, trigger, wait, max_files) -> DataFrame:
    events = route_events(_trips(spark, tables_dir, max_files), _routes(spark, tables_dir, max_files))
    return _hourly(spark, name, folder, events, lambda e: route_segments(e, HOUR_SECONDS), trigger, wait)


def stream_transport_type_passengers(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Peak of each type's running passenger sum in record order, exact for any arrival order."""
    trips = _trips(spark, tables_dir, max_files).select("transport_type", "ts", "seq", "current_passengers")
    hours = _hourly(spark, "stream_transport_type_passengers", folder, trips, lambda t: metrics.type_buckets(t, HOUR_SECONDS), trigger, wait)
    return metrics.peak_per_type(hours)


def stream_least_occupied_transport_type(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Lowest running occupancy sum of any (type, clock hour), earliest on ties; late trips count."""
    trips = _trips(spark, tables_dir, max_files).select("transport_type", "ts", "seq", "capacity", "current_passengers")

    def lows(records):
        return metrics.lowest_occupancy_sums(records).withColumn(BUCKET, time_bucket(F.col("window_start"), HOUR_SECONDS))

    hours = _hourly(spark, "stream_least_occupied_transport_type", folder, trips, lows, trigger, wait)
    return metrics.lowest_of_all(metrics.chained_lows(hours))


def stream_route_totals(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Live per-route totals joined to the route version in force, exact
    whatever the arrival order of trips and route records."""
    return metrics.route_totals(
        _route_segments(spark, tables_dir, "stream_route_totals", folder, trigger, wait, max_files)
    )


def stream_least_occupied_route(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Emptiest matched trip's route per route type while routes keep changing."""
    return metrics.least_occupied_routes(
        _route_segments(spark, tables_dir, "stream_least_occupied_route", folder, trigger, wait, max_files)
    )


def stream_route_update_feed(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """Route records that really change their route, found among each hour's changes."""

    def changes(log):
        return routes.route_changes(log.withColumn(BUCKET, time_bucket(F.col("ts"), HOUR_SECONDS)), ["route_id", BUCKET])

    log = _routes(spark, tables_dir, max_files).where(F.col("route_id").isNotNull())
    return routes.route_update_feed(_hourly(spark, "stream_route_update_feed", folder, log, changes, trigger, wait).drop(BUCKET))


def stream_input_times(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """The latest record time seen on the trip and route streams: the moment a
    snapshot of the streaming metrics stands for."""
    trips_ts = _trips(spark, tables_dir, max_files).select("ts")
    routes_ts = _routes(spark, tables_dir, max_files).select("ts")
    latest = trips_ts.unionByName(routes_ts).agg(F.max("ts").alias("as_of"))
    return _keyed(spark, "stream_input_times", folder, latest, [], trigger, wait, "as_of timestamp")


# The thirteen streaming metrics, the input clock, and how each becomes metric rows.
METRIC_STREAMS = {
    "input_times": stream_input_times,
    S.TOTAL_PASSENGERS_PER_ROUTE: stream_route_totals,
    S.AVAILABLE_SEATS_PER_ROUTE: stream_available_seats,
    S.OCCUPANCY_PERCENTAGE_PER_TRIP: stream_occupancy_per_trip,
    S.TOTAL_PASSENGERS_FOR_ALL_TRIPS: stream_total_passengers_for_all_trips,
    S.TOTAL_SEATING_CAPACITY: stream_total_seating_capacity,
    S.TOTAL_OCCUPANCY_PERCENTAGE: stream_total_occupancy_percentage,
    S.AVERAGE_PASSENGERS_PER_TYPE: stream_average_passengers,
    S.TYPE_WITH_MAX_PASSENGERS: stream_transport_type_passengers,
    S.LEAST_OCCUPIED_ROUTE_PER_TYPE: stream_least_occupied_route,
    S.OPERATOR_WITH_MAX_OCCUPANCY: stream_max_occupancy,
    S.PASSENGER_WITH_MOST_TRIPS: stream_passenger_with_most_trips,
    S.MOST_USED_TYPE_LAST_HOUR: stream_most_used_transport_type,
    S.LEAST_OCCUPIED_TYPE_LAST_HOUR: stream_least_occupied_transport_type,
}

METRIC_VALUES = {
    S.TOTAL_PASSENGERS_PER_ROUTE: ("total_passengers", {"route_id": "route_id", "transport_type": "transport_type"}),
    S.AVAILABLE_SEATS_PER_ROUTE: ("capacity", {"route_id": "route_id", "transport_type": "transport_type"}),
    S.OCCUPANCY_PERCENTAGE_PER_TRIP: ("occupancy_percentage", {"route_id": "route_id", "transport_type": "transport_type"}),
    S.TOTAL_PASSENGERS_FOR_ALL_TRIPS: ("total_passengers", {}),
    S.TOTAL_SEATING_CAPACITY: ("total_capacity", {}),
    S.TOTAL_OCCUPANCY_PERCENTAGE: ("occupancy_percentage", {}),
    S.AVERAGE_PASSENGERS_PER_TYPE: ("average_passengers", {"transport_type": "transport_type"}),
    S.TYPE_WITH_MAX_PASSENGERS: ("peak_passengers", {"transport_type": "transport_type"}),
    S.LEAST_OCCUPIED_ROUTE_PER_TYPE: ("occupancy_percentage", {"route_id": "route_id", "transport_type": "transport_type"}),
    S.OPERATOR_WITH_MAX_OCCUPANCY: ("max_occupancy", {"passenger_name": "operator_label"}),
    S.PASSENGER_WITH_MOST_TRIPS: ("trip_count", {"passenger_name": "passenger_name"}),
    S.MOST_USED_TYPE_LAST_HOUR: ("trip_count", {"transport_type": "transport_type"}),
    S.LEAST_OCCUPIED_TYPE_LAST_HOUR: ("occupancy_sum", {"transport_type": "transport_type"}),
}


def stream_all_metrics(spark: SparkSession, tables_dir: str, folder: str | None = None, trigger=None, wait=True, max_files=None) -> DataFrame:
    """All thirteen metrics as continuous queries over the trip and route
    streams, run side by side (one thread each, each with its own checkpoint
    under ``folder``), their current states united in the metric layout.
    Rows are stamped with the latest record time seen; per-trip occupancy
    rows keep their trip's time.  Running again with the same ``folder``
    resumes every query from its checkpoint."""
    folder = _folder(spark, "stream_all_metrics", folder)

    def run(item):
        key, job = item
        return key, job(spark, tables_dir, folder=f"{folder}/{job.__name__}", trigger=trigger, wait=wait, max_files=max_files)

    with ThreadPoolExecutor(max_workers=len(METRIC_STREAMS)) as pool:
        states = dict(pool.map(run, METRIC_STREAMS.items()))
    as_of = states.pop("input_times").agg(F.max("as_of")).scalar()
    frames = []
    for metric_type, df in states.items():
        value, dims = METRIC_VALUES[metric_type]
        per_trip = metric_type == S.OCCUPANCY_PERCENTAGE_PER_TRIP
        # the per-route-id sums publish no route, so the route only separates their row ids
        seq = "seq" if per_trip else F.col("route_id") if metric_type == S.TOTAL_PASSENGERS_FOR_ALL_TRIPS else F.lit(0)
        frames.append(
            metric_rows.metric_rows(
                df, metric_type, value, kind="trip" if per_trip else "stream", ts="ts" if per_trip else as_of, seq=seq, **dims
            )
        )
    return metric_rows.union_all(frames)
