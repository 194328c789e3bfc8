"""The shared eight-column metric layout, the union of all metrics, and the
per-record metric history.

Every metric row carries ``metric_id``, ``metric_type``, ``value`` and ``ts``;
dimensions that do not apply are ``0`` (route id) or ``""`` (text).  Row ids
are repeatable: an md5 of the metric type, the triggering record's kind, time
and position and the row's value, laid out as a UUID, so a recomputed batch
gets the same ids and an idempotent sink drops replays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline import schemas as S
from fareline.functions import rounded_occupancy
from fareline.plans import history, metrics
from fareline.plans.segments import route_events, route_segments


def metric_id(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def metric_row(
    metric_type: str,
    value: str | Column,
    kind: str | Column = "trip",
    ts: str | Column = "ts",
    seq: str | Column = "seq",
    route_id: str | Column | None = None,
    transport_type: str | Column | None = None,
    passenger_name: str | Column | None = None,
) -> Column:
    """A result fitted to the metric layout, as a struct; ``with_ids`` completes it."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    route = F.coalesce(c(route_id).cast("long"), F.lit(0).cast("long")) if route_id is not None else F.lit(0).cast("long")
    ttype = F.coalesce(c(transport_type), F.lit("")) if transport_type is not None else F.lit("")
    pname = F.coalesce(c(passenger_name), F.lit("")) if passenger_name is not None else F.lit("")
    return F.struct(
        F.lit(metric_type).alias("metric_type"),
        c(value).cast("double").alias("value"),
        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
        c(ts).alias("ts"),
        c(seq).cast("long").alias("seq"),
        route.alias("route_id"),
        ttype.alias("transport_type"),
        pname.alias("passenger_name"),
    )


def with_ids(rows: DataFrame) -> DataFrame:
    """The eight-column metric rows, each with its id."""
    named = ("metric_type", "kind", F.unix_micros("ts"), "seq", "route_id", "transport_type", "passenger_name", "value")
    return rows.select(
        metric_id(*[F.col(c) if isinstance(c, str) else c for c in named]).alias("metric_id"),
        "metric_type", "value", "ts", "route_id", "transport_type", F.lit("").alias("operator_name"), "passenger_name",
    )


def metric_rows(df: DataFrame, metric_type: str, value: str | Column, **fields) -> DataFrame:
    """One metric row for each row of ``df``; ``fields`` are those of :func:`metric_row`."""
    return with_ids(df.select(metric_row(metric_type, value, **fields).alias("row")).select("row.*"))


def each_of(df: DataFrame, *rows: Column) -> DataFrame:
    """Several metric rows for each row of ``df``, which is computed once; null ones are left out."""
    rows = df.select(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return with_ids(rows.where(F.col("metric_type").isNotNull()))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def metric_history(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """One metric row per triggering record for all thirteen metrics: the
    table the streaming job fills, rebuilt in batch.

    Metrics that run over the same key share one scan."""
    by_route = each_of(
        history.per_route(trips, route_log),
        F.when(F.col("matched"), metric_row(S.TOTAL_PASSENGERS_PER_ROUTE, "route_total", route_id="route_id",
                                            transport_type="transport_type")),
        metric_row(S.TOTAL_PASSENGERS_FOR_ALL_TRIPS, "route_total"),
        F.when(F.col("ranked"), metric_row(S.LEAST_OCCUPIED_ROUTE_PER_TYPE, "best.occ", route_id="best.route_id",
                                          transport_type="transport_type")),
    )
    by_type = each_of(
        history.per_transport_type(trips),
        metric_row(S.AVERAGE_PASSENGERS_PER_TYPE, F.col("running_passengers") / F.col("step"), transport_type="transport_type"),
        metric_row(S.TYPE_WITH_MAX_PASSENGERS, "peak_passengers", transport_type="transport_type"),
    )
    by_hour = each_of(
        history.per_type_and_hour(trips),
        metric_row(S.MOST_USED_TYPE_LAST_HOUR, "leader.n", transport_type="leader.transport_type"),
        metric_row(S.LEAST_OCCUPIED_TYPE_LAST_HOUR, "low.occupancy_sum", transport_type="low.transport_type"),
    )
    is_trip, both_seen = F.col("kind") == "trip", (F.col("n_trips") > 0) & (F.col("n_routes") > 0)
    of_record = {"route_id": "route_id", "transport_type": "transport_type"}
    overall = each_of(
        history.over_all_records(trips, route_log),
        F.when(~is_trip, metric_row(S.AVAILABLE_SEATS_PER_ROUTE, "seats", kind="route", **of_record)),
        F.when(~is_trip, metric_row(S.TOTAL_SEATING_CAPACITY, "total_capacity", kind="route")),
        F.when(is_trip, metric_row(S.OCCUPANCY_PERCENTAGE_PER_TRIP, rounded_occupancy(), **of_record)),
        F.when(both_seen, metric_row(S.TOTAL_OCCUPANCY_PERCENTAGE, history.share_of_seats(), kind=F.col("kind"))),
        F.when(history.has_operator_and_seats(), metric_row(
            S.OPERATOR_WITH_MAX_OCCUPANCY, F.greatest("max_occupancy", F.lit(0.0)),
            passenger_name=F.when(F.col("max_occupancy") > 0, "global"))),
    )
    leaders = metric_rows(history.passenger_leader_history(trips), S.PASSENGER_WITH_MOST_TRIPS, "trip_count",
                          passenger_name="passenger_name")
    return union_all([by_route, by_type, by_hour, overall, leaders])


def all_metrics(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Final values of all thirteen metrics in the metric layout.  Each row is
    stamped with the latest record time of the inputs it reads, the moment
    the snapshot stands for."""
    trips_as_of = trips.agg(F.max("ts")).scalar()
    routes_as_of = route_log.agg(F.max("ts")).scalar()
    both_as_of = F.greatest(trips_as_of, routes_as_of)
    segments = route_segments(route_events(trips, route_log))

    def rows(df, metric_type, value, as_of, seq=F.lit(0), **dims):
        return metric_rows(df, metric_type, value, kind="final", ts=as_of, seq=seq, **dims)

    frames = [
        rows(metrics.route_totals(segments), S.TOTAL_PASSENGERS_PER_ROUTE, "total_passengers",
             both_as_of, route_id="route_id", transport_type="transport_type"),
        rows(metrics.available_seats_per_route(route_log), S.AVAILABLE_SEATS_PER_ROUTE, "capacity", routes_as_of,
             route_id="route_id", transport_type="transport_type"),
        metric_rows(metrics.occupancy_percentage_per_trip(trips), S.OCCUPANCY_PERCENTAGE_PER_TRIP, "occupancy_percentage",
                    kind="final", route_id="route_id", transport_type="transport_type"),
        rows(metrics.total_passengers_for_all_trips(trips), S.TOTAL_PASSENGERS_FOR_ALL_TRIPS, "total_passengers",
             trips_as_of, seq=F.col("route_id")),
        rows(metrics.total_seating_capacity(route_log), S.TOTAL_SEATING_CAPACITY, "total_capacity", routes_as_of),
        rows(metrics.total_occupancy_percentage(trips, route_log), S.TOTAL_OCCUPANCY_PERCENTAGE, "occupancy_percentage",
             both_as_of),
        rows(metrics.average_passengers_per_transport_type(trips), S.AVERAGE_PASSENGERS_PER_TYPE, "average_passengers",
             trips_as_of, transport_type="transport_type"),
        rows(metrics.transport_type_with_max_passengers(trips), S.TYPE_WITH_MAX_PASSENGERS, "peak_passengers",
             trips_as_of, transport_type="transport_type"),
        rows(metrics.least_occupied_routes(segments), S.LEAST_OCCUPIED_ROUTE_PER_TYPE,
             "occupancy_percentage", both_as_of, route_id="route_id", transport_type="transport_type"),
        rows(metrics.operator_with_max_occupancy(trips), S.OPERATOR_WITH_MAX_OCCUPANCY, "max_occupancy", trips_as_of,
             passenger_name="operator_label"),
        rows(metrics.passenger_with_most_trips(trips), S.PASSENGER_WITH_MOST_TRIPS, "trip_count", trips_as_of,
             passenger_name="passenger_name"),
        rows(metrics.most_used_transport_type_last_hour(trips), S.MOST_USED_TYPE_LAST_HOUR, "trip_count", trips_as_of,
             transport_type="transport_type"),
        rows(metrics.least_occupied_transport_type_last_hour(trips), S.LEAST_OCCUPIED_TYPE_LAST_HOUR, "occupancy_sum",
             trips_as_of, transport_type="transport_type"),
    ]
    return union_all(frames)
