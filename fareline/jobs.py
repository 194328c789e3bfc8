"""Batch jobs: each reads its tables from a folder of Parquet tables and
returns the result DataFrame.  The plans themselves take DataFrames, so the
same logic runs over any source (files, a topic read in batch, a catalog)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline import tables
from fareline.functions import detail
from fareline.plans import demand, history, metric_rows, metrics, named, ridership, routes, store, trip_facts
from fareline.plans.route_service import RouteLog, in_runs
from fareline.session import run_folder
from fareline.sources import results_topic, route_topic, trip_topic
from fareline.streaming.sinks import batch_folder, read_batches, write_batch


def _trips(spark: SparkSession, d: str) -> DataFrame:
    return tables.trips(spark, d)


def _log(spark: SparkSession, d: str) -> DataFrame:
    return tables.route_log(spark, d)


# The thirteen metrics, final values -----------------------------------------------------------------------------


def total_passengers_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_passengers_per_route(_trips(spark, tables_dir), _log(spark, tables_dir))


def available_seats_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.available_seats_per_route(_log(spark, tables_dir))


def occupancy_percentage_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.occupancy_percentage_per_trip(_trips(spark, tables_dir))


def total_passengers_for_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_passengers_for_all_trips(_trips(spark, tables_dir))


def total_seating_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_seating_capacity(_log(spark, tables_dir))


def total_occupancy_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_occupancy_percentage(_trips(spark, tables_dir), _log(spark, tables_dir))


def average_passengers_per_transport_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.average_passengers_per_transport_type(_trips(spark, tables_dir))


def transport_type_with_max_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.transport_type_with_max_passengers(_trips(spark, tables_dir))


def least_occupied_route_per_transport_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.least_occupied_route_per_transport_type(_trips(spark, tables_dir), _log(spark, tables_dir))


def operator_with_max_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.operator_with_max_occupancy(_trips(spark, tables_dir))


def passenger_with_most_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.passenger_with_most_trips(_trips(spark, tables_dir))


def most_used_transport_type_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.most_used_transport_type_last_hour(_trips(spark, tables_dir))


def least_occupied_transport_type_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.least_occupied_transport_type_last_hour(_trips(spark, tables_dir))


# Building blocks published on their own --------------------------------------------------------------------------


def trips_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.trips_per_passenger(_trips(spark, tables_dir))


def max_occupancy_per_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.max_occupancy_per_operator(_trips(spark, tables_dir))


def hourly_trips_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_trips_by_type(_trips(spark, tables_dir))


def hourly_occupancy_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_occupancy_by_type(_trips(spark, tables_dir))


# Metrics as their names promise ----------------------------------------------------------------------------------


def grand_total_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.grand_total_passengers(_trips(spark, tables_dir))


def current_seating_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.current_seating_capacity(_log(spark, tables_dir))


def current_occupancy_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.current_occupancy_percentage(_trips(spark, tables_dir), _log(spark, tables_dir))


def top_transport_type_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.top_transport_type_by_passengers(_trips(spark, tables_dir))


def max_occupancy_operator_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.max_occupancy_operator_named(_trips(spark, tables_dir))


def hourly_top_transport_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.hourly_top_transport_type(_trips(spark, tables_dir))


def hourly_least_occupied_type_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named.hourly_least_occupied_type_by_mean(_trips(spark, tables_dir))


# Route table ------------------------------------------------------------------------------------------------------


def current_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.current_routes(_log(spark, tables_dir))


def route_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_versions(_log(spark, tables_dir))


def trips_with_route_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.trips_with_route_asof(_trips(spark, tables_dir), _log(spark, tables_dir))


def route_totals_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_totals_enriched(_trips(spark, tables_dir), _log(spark, tables_dir))


def unmatched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.unmatched_trips(_trips(spark, tables_dir), _log(spark, tables_dir))


def trip_route_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.trip_route_attribute_drift(_trips(spark, tables_dir), _log(spark, tables_dir))


def route_update_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_update_feed(_log(spark, tables_dir))


def add_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.add_routes(tables.read(spark, tables_dir, tables.ROUTE_REQUESTS), _log(spark, tables_dir))


def _log_with_additions(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The route log and what earlier runs with the same ``out`` added to it."""
    log, added = _log(spark, tables_dir), read_batches(spark, f"{out}/route_log_additions")
    return log if added is None else log.unionByName(added.select(*log.columns))


def update_routes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decide every update request; accepted updates are appended to the route
    log (as new rows only, under ``out``/route_log_additions) and rejected ones
    are kept apart with their reason (``out``/rejected).  Returns the decisions."""
    out, run = out or run_folder(spark, "update_routes"), uuid.uuid4().hex
    requests, log = tables.read(spark, tables_dir, tables.ROUTE_REQUESTS), _log_with_additions(spark, tables_dir, out)
    write_batch(routes.update_routes(requests, log, routes.add_routes(requests, log)), f"{out}/decisions", run)
    decided = spark.read.parquet(batch_folder(f"{out}/decisions", run))
    accepted = decided.where(F.col("accepted")).select("request_id", "route_id", *S.ROUTE_ATTRIBUTES, "ts")
    write_batch(routes.append_to_log(log, accepted), f"{out}/route_log_additions", run)
    decided.where(~F.col("accepted")).write.mode("append").parquet(f"{out}/rejected")
    return decided.drop("reason")


def apply_route_requests(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The route service over a set of requests: appends the written routes to
    the log, publishes each written route keyed by its id, publishes the
    updates that change a route to the update feed, keeps rejected requests
    apart with their reason, and writes the route table of the new log, each
    under ``out``.  The appended rows are written first and everything else
    is derived from that written table.  A later run with the same ``out`` sees
    the routes that this one added.  Returns the route rows of this run."""
    out, run = out or run_folder(spark, "apply_route_requests"), uuid.uuid4().hex
    requests, log = tables.read(spark, tables_dir, tables.ROUTE_REQUESTS), _log_with_additions(spark, tables_dir, out)
    planned = routes.apply_route_requests(requests, log)
    write_batch(planned.new_log_rows, f"{out}/route_log_additions", run)
    planned.rejected.write.mode("append").parquet(f"{out}/rejected")
    added = spark.read.parquet(batch_folder(f"{out}/route_log_additions", run))
    outcome = routes.outcome_of(log, added, planned.written, spark.read.parquet(f"{out}/rejected"))
    route_topic.encode_routes(added).write.mode("append").parquet(f"{out}/published_routes")
    outcome.update_feed.write.mode("append").parquet(f"{out}/update_feed")
    outcome.current.write.mode("overwrite").parquet(f"{out}/route_table")
    return added.select("request_id", "route_id", *S.ROUTE_ATTRIBUTES, "ts", "change")


def route_requests_in_runs(spark: SparkSession, tables_dir: str, out: str | None = None, runs: int = 4) -> DataFrame:
    """The route service over time: requests applied run after run to one lasting
    route log under ``out``.  Returns the route table after the last run."""
    log = RouteLog(spark, _log(spark, tables_dir), out or run_folder(spark, "route_requests_in_runs"))
    for run, requests in enumerate(in_runs(tables.read(spark, tables_dir, tables.ROUTE_REQUESTS), runs)):
        log.apply(requests, run)
    return log.current_routes()


# Histories --------------------------------------------------------------------------------------------------------


def total_passengers_per_route_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.total_passengers_per_route_history(_trips(spark, tables_dir), _log(spark, tables_dir))


def total_passengers_for_all_trips_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.total_passengers_for_all_trips_history(_trips(spark, tables_dir))


def total_seating_capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.total_seating_capacity_history(_log(spark, tables_dir))


def total_occupancy_percentage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.total_occupancy_percentage_history(_trips(spark, tables_dir), _log(spark, tables_dir))


def average_passengers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.average_passengers_history(_trips(spark, tables_dir))


def transport_type_running_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.transport_type_running_passengers(_trips(spark, tables_dir))


def least_occupied_route_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.least_occupied_route_history(_trips(spark, tables_dir), _log(spark, tables_dir))


def max_occupancy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.max_occupancy_history(_trips(spark, tables_dir))


def passenger_leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.passenger_leader_history(_trips(spark, tables_dir))


def hourly_type_leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hourly_type_leader_history(_trips(spark, tables_dir))


def hourly_least_occupied_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hourly_least_occupied_history(_trips(spark, tables_dir))


def metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_rows.metric_history(_trips(spark, tables_dir), _log(spark, tables_dir))


def all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_rows.all_metrics(_trips(spark, tables_dir), _log(spark, tables_dir))


# Wire formats -----------------------------------------------------------------------------------------------------


def _messages(spark: SparkSession, d: str, name: str) -> DataFrame:
    return tables.read(spark, d, name)


def decode_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the trip topic; rejected messages go to a quarantine table and
    the typed trips are written, under a new folder of this run."""
    messages = _messages(spark, tables_dir, tables.TRIP_MESSAGES)
    out = run_folder(spark, "decode_trips")
    trip_topic.rejected_trip_messages(messages).write.parquet(f"{out}/quarantine")
    trip_topic.decoded_trips(messages).write.parquet(f"{out}/trips")
    return spark.read.parquet(f"{out}/trips")


def decode_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the route topic into the route log, quarantining bad messages."""
    messages = _messages(spark, tables_dir, tables.ROUTE_MESSAGES)
    out = run_folder(spark, "decode_routes")
    route_topic.rejected_route_messages(messages).write.parquet(f"{out}/quarantine")
    route_topic.decoded_routes(messages).write.parquet(f"{out}/route_log")
    return spark.read.parquet(f"{out}/route_log")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips_bad = trip_topic.rejected_trip_messages(_messages(spark, tables_dir, tables.TRIP_MESSAGES))
    routes_bad = route_topic.rejected_route_messages(_messages(spark, tables_dir, tables.ROUTE_MESSAGES))
    return trips_bad.unionByName(routes_bad)


def encode_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_topic.encode_trips(_trips(spark, tables_dir))


def encode_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_topic.encode_routes(_log(spark, tables_dir))


def raw_trip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_topic.raw_trip_fields(_messages(spark, tables_dir, tables.TRIP_MESSAGES))


def route_table_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current route table straight from the route topic: quarantine the
    rejected messages, then keep the latest accepted message per route."""
    messages = _messages(spark, tables_dir, tables.ROUTE_MESSAGES)
    out = run_folder(spark, "route_table_from_messages")
    route_topic.rejected_route_messages(messages).write.parquet(f"{out}/quarantine")
    routes.current_routes(route_topic.decoded_routes(messages)).write.parquet(f"{out}/routes")
    return spark.read.parquet(f"{out}/routes")


def encode_metric_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_topic.encode_metric_envelopes(tables.read(spark, tables_dir, tables.METRIC_STORE))


def decode_metric_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_topic.decode_metric_envelopes(_messages(spark, tables_dir, tables.RESULT_MESSAGES))


def trip_occupancy_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips(spark, tables_dir).select("trip_id", "seq", detail.trip_occupancy_detail().alias("detail"))


def route_total_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = routes.trips_with_route_state(_trips(spark, tables_dir), _log(spark, tables_dir), with_total=True, trip_columns=[])
    return st.select("route_id", "ts", "seq", detail.route_total_detail(routes.matched()).alias("detail"))


# Metric store -----------------------------------------------------------------------------------------------------


def _store(spark: SparkSession, d: str) -> DataFrame:
    return tables.read(spark, d, tables.METRIC_STORE)


def list_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.list_metrics(_store(spark, tables_dir))


def metric_by_id(spark: SparkSession, tables_dir: str, metric_id: str | None = None) -> DataFrame:
    """Point lookup; without an id, looks up the smallest stored id written in
    upper case, which exercises the case-blind match."""
    s = _store(spark, tables_dir)
    wanted = metric_id if metric_id is not None else F.upper(s.agg(F.min("metric_id")).scalar())
    return store.metric_by_id(s, wanted)


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.latest_metrics(_store(spark, tables_dir))


def metric_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.metric_hourly_summary(_store(spark, tables_dir))


def metrics_by_type(spark: SparkSession, tables_dir: str, metric_type: str = S.TOTAL_PASSENGERS_PER_ROUTE) -> DataFrame:
    return store.metrics_by_type(_store(spark, tables_dir), metric_type)


def metrics_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'metrics_table_roundtrip')}/metrics"
    return store.metrics_table_roundtrip(spark, _store(spark, tables_dir), path)


def results_to_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'results_to_metrics_table')}/metrics"
    return store.results_to_metrics_table(spark, _messages(spark, tables_dir, tables.RESULT_MESSAGES), path)


# Demand against supply --------------------------------------------------------------------------------------------


def route_load_factor_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.route_load_factor_by_hour(_trips(spark, tables_dir), _log(spark, tables_dir))


def operator_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.operator_summary(_trips(spark, tables_dir))


def origin_destination_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.origin_destination_demand(_trips(spark, tables_dir))


def route_capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.route_capacity_history(_trips(spark, tables_dir), _log(spark, tables_dir))


# Ridership --------------------------------------------------------------------------------------------------------


def ridership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.ridership_report(_trips(spark, tables_dir))


def route_service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.route_service_gaps(_trips(spark, tables_dir), _log(spark, tables_dir))


def load_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the messages into a new trip table."""
    messages = [_messages(spark, tables_dir, t) for t in (tables.TRIP_MESSAGES, tables.ROUTE_MESSAGES)]
    return trip_facts.load_trip_facts(spark, *messages, run_folder(spark, "load_trip_facts"))
