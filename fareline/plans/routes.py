"""The route table and everything that reads it as of a time.

The route log (``route_records``) is the single source of truth: one row per
received route record, re-sends and updates included, with delete markers.
The current table, the version intervals, the update feed and every trip's
route "as it stood then" all derive from that one log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.asof import asof
from fareline.operators.scan import running, running_max, running_min, running_sum
from fareline.plans.route_service import ENTRY, decide_updates, entries_of, written_entries
from fareline.schemas import ROUTE_ATTRIBUTES

ROUTE_STATE_FIELDS = ["deleted", *ROUTE_ATTRIBUTES]


def matched(state: str = "route") -> Column:
    """True where a trip found a route row in force that is not a delete."""
    return F.col(state).isNotNull() & ~F.col(f"{state}.deleted")


def route_capacity(state: str = "route") -> Column:
    """The matched row's capacity, a missing capacity read as 0."""
    return F.coalesce(F.col(f"{state}.capacity"), F.lit(0))


def trips_with_route_state(
    trips: DataFrame,
    route_log: DataFrame,
    with_total: bool = False,
    trip_columns: list[str] | None = None,
    route_fields: list[str] | None = None,
) -> DataFrame:
    """Trips with a non-null route id, each with ``route``: the latest route
    row of its id at or before the trip's time, as
    ``struct(ts, seq, deleted, origin, destination, capacity, transport_type, operator_name)``
    (NULL when the route has no row yet).  ``with_total`` adds ``route_total``,
    the running passenger sum of the route id up to and including the trip,
    whether or not the trip matched.

    ``trip_columns`` and ``route_fields`` narrow what the lookup carries
    through its shuffle to what the caller reads (``deleted`` is always kept).
    """
    total = ("route_total", "current_passengers") if with_total else None
    if trip_columns is not None:
        needed = ["route_id", "ts", "seq"] + (["current_passengers"] if with_total else [])
        trips = trips.select(*dict.fromkeys(needed + trip_columns))
    fields = ROUTE_STATE_FIELDS if route_fields is None else ["deleted", *[f for f in route_fields if f != "deleted"]]
    log = route_log.select("route_id", "ts", "seq", *fields)
    return asof(trips, log, key="route_id", log_fields=fields, state_col="route", probe_total=total)


def latest_per_route(route_log: DataFrame) -> DataFrame:
    """The latest row of every route id (by ts, then seq), deletes included."""
    latest = F.max(F.struct("ts", "seq", *ROUTE_STATE_FIELDS)).alias("latest")
    return route_log.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(latest)


def current_routes(route_log: DataFrame) -> DataFrame:
    """The route table after the whole log: the latest row of every route id
    that is not a delete; a route deleted and later recorded again is present.
    """
    return latest_per_route(route_log).where(~F.col("latest.deleted")).select(
        "route_id",
        F.col("latest.origin").alias("origin"),
        F.col("latest.destination").alias("destination"),
        F.coalesce(F.col("latest.capacity"), F.lit(0)).alias("capacity"),
        F.col("latest.transport_type").alias("transport_type"),
        F.col("latest.operator_name").alias("operator_name"),
        F.col("latest.ts").alias("ts"),
    )


def route_versions(route_log: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every non-delete route
    row; ``valid_to`` is the time of the route's next row of any kind, NULL
    for the last.  The next row is an exclusive backwards running min of the
    record order, so a route with a long log is split like any other scan.
    """
    keyed = route_log.where(F.col("route_id").isNotNull())
    nxt = running(
        keyed,
        keys=["route_id"],
        order=["ts", "seq"],
        aggs=[running_min("next_row", F.struct("ts", "seq"))],
        exclusive=True,
        descending=True,
    )
    return nxt.where(~F.col("deleted")).select(
        "seq",
        "route_id",
        "origin",
        "destination",
        F.coalesce(F.col("capacity"), F.lit(0)).alias("capacity"),
        "transport_type",
        "operator_name",
        F.col("ts").alias("valid_from"),
        F.col("next_row.ts").alias("valid_to"),
    )


def route_update_feed(route_log: DataFrame) -> DataFrame:
    """Route rows that really change their route: a non-delete row whose
    previous row of the same id exists, is not a delete and differs in at
    least one attribute (NULL equal to NULL).  First rows, unchanged re-sends
    and rows after a delete are not updates.
    """
    keyed = route_log.where(F.col("route_id").isNotNull())
    prev = running(
        keyed,
        keys=["route_id"],
        order=["ts", "seq"],
        aggs=[running_max("prev", F.struct("ts", "seq", *ROUTE_STATE_FIELDS))],
        exclusive=True,
    )
    changed = None
    for a in ROUTE_ATTRIBUTES:
        diff = ~F.col(a).eqNullSafe(F.col(f"prev.{a}"))
        changed = diff if changed is None else (changed | diff)
    return prev.where(~F.col("deleted") & F.col("prev").isNotNull() & ~F.col("prev.deleted") & changed).select(
        "seq", "route_id", *ROUTE_ATTRIBUTES, "ts"
    )


def route_changes(route_log: DataFrame, keys: list[str]) -> DataFrame:
    """The log without rows that repeat the row before them within the same ``keys``.

    ``route_update_feed`` of the rest is that of the whole log.
    """
    before = Window.partitionBy(*keys).orderBy("ts", "seq")
    same = F.lit(True)
    for c in ("deleted", *ROUTE_ATTRIBUTES):
        same = same & F.lag(c).over(before).eqNullSafe(F.col(c))
    return route_log.withColumn("_repeats", same & (F.row_number().over(before) > 1)).where(~F.col("_repeats")).drop("_repeats")


def trips_with_route_asof(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Every trip joined to the route row in force at its time; trips with no
    such row (unknown route, not yet recorded, or deleted) are dropped.
    """
    st = trips_with_route_state(trips, route_log, trip_columns=["trip_id", "transport_type", "capacity", "current_passengers"])
    return st.where(matched()).select(
        "trip_id",
        "route_id",
        "ts",
        "seq",
        "transport_type",
        "capacity",
        "current_passengers",
        F.col("route.seq").alias("route_seq"),
        F.col("route.origin").alias("route_origin"),
        F.col("route.destination").alias("route_destination"),
        route_capacity().alias("route_capacity"),
        F.col("route.transport_type").alias("route_transport_type"),
        F.col("route.operator_name").alias("route_operator_name"),
    )


def route_totals_enriched(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """After every trip, its route id's running passenger total, with the
    route row in force where one exists (left as-of join)."""
    st = trips_with_route_state(trips, route_log, with_total=True, trip_columns=[], route_fields=["capacity", "transport_type"])
    is_matched = matched()
    return st.select(
        "route_id",
        "ts",
        "seq",
        F.col("route_total").alias("total_passengers"),
        is_matched.alias("matched"),
        F.when(is_matched, F.col("route.transport_type")).alias("route_transport_type"),
        F.when(is_matched, route_capacity()).alias("route_capacity"),
    )


def unmatched_trips(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Trips that found no route row in force, with the reason:
    ``unknown_route`` (the id never occurs in the log), ``not_yet`` (all its
    rows are later than the trip) or ``deleted`` (the row in force is a delete).
    """
    st = trips_with_route_state(trips, route_log, trip_columns=["trip_id"], route_fields=[]).where(~matched() | F.col("route").isNull())
    known = route_log.where(F.col("route_id").isNotNull()).select("route_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("route").isNotNull(), F.lit("deleted"))
        .when(F.col("_known"), F.lit("not_yet"))
        .otherwise(F.lit("unknown_route"))
    )
    return st.join(known, "route_id", "left").select("trip_id", "route_id", "ts", "seq", reason.alias("reason"))


DRIFT_COLUMNS = ["transport_type", "capacity", "operator_name", "origin", "destination"]


def trip_route_attribute_drift(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Matched trips whose copied route attributes differ from the route row
    in force at their time; ``differing`` names the columns, in a fixed order.
    """
    st = trips_with_route_state(trips, route_log, trip_columns=["trip_id", *DRIFT_COLUMNS]).where(matched())
    route_value = {c: F.col(f"route.{c}") for c in DRIFT_COLUMNS}
    route_value["capacity"] = route_capacity()
    flags = [F.when(~F.col(c).eqNullSafe(route_value[c]), F.lit(c)) for c in DRIFT_COLUMNS]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        st.select("trip_id", "route_id", "ts", "seq", differing.alias("differing"))
        .where(F.size("differing") > 0)
    )


# Route service requests -----------------------------------------------------------------------------------------

REQUEST_ORDER = ["ts", "request_id"]


def _position(df: DataFrame, name: str) -> DataFrame:
    """1-based position of each row in request order, as a distributed running count."""
    return running(df, keys=[], order=REQUEST_ORDER, aggs=[running_sum(name, F.lit(1).cast("long"))])


def add_routes(requests: DataFrame, route_log: DataFrame) -> DataFrame:
    """Insert requests (action ``add``).  An add without an id gets
    ``M + k``: M the largest route id in the log, k its position among the
    adds without an id in request order.  An add with an id keeps it and so
    overwrites that route.  Attributes are taken as given, nothing validated.
    """
    adds = requests.where(F.col("action") == "add")
    largest = route_log.agg(F.max("route_id")).scalar()
    fresh = _position(adds.where(F.col("route_id").isNull()), "_k").withColumn(
        "route_id", F.coalesce(largest, F.lit(0).cast("long")) + F.col("_k")
    )
    given = adds.where(F.col("route_id").isNotNull())
    cols = ["request_id", "route_id", *ROUTE_ATTRIBUTES, "ts"]
    return fresh.select(*cols).unionByName(given.select(*cols))


def update_routes(requests: DataFrame, route_log: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Decide every update request (action ``update``): accepted when its route exists
    just before it, going by the log and by the routes that earlier requests ``added``
    (rows of :func:`add_routes`); refused otherwise, unknown and missing ids included.
    The request's five attributes (NULLs included) are what an accepted
    update writes.
    """
    entries = entries_of(route_log)
    if added is not None:
        entries = entries.unionByName(written_entries(added).select(*ENTRY))
    return decide_updates(requests.where(F.col("action") == "update"), entries).select(
        "request_id", "route_id", "accepted", *ROUTE_ATTRIBUTES, "ts", "reason"
    )


def append_to_log(route_log: DataFrame, rows: DataFrame) -> DataFrame:
    """New log rows for written routes: seq continues after the log's largest
    seq in request order; the result is the log with those rows appended."""
    largest = route_log.agg(F.max("seq")).scalar()
    carried = [c for c in ("request_id", "change") if c in rows.columns]
    new_rows = _position(rows, "_k").select(
        "route_id",
        *ROUTE_ATTRIBUTES,
        "ts",
        (F.coalesce(largest, F.lit(0).cast("long")) + F.col("_k")).alias("seq"),
        F.lit(False).alias("deleted"),
        *carried,
    )
    return new_rows


@dataclass
class RouteRequestOutcome:
    """Everything the route service produces from one set of requests."""

    written: DataFrame
    rejected: DataFrame
    new_log_rows: DataFrame
    log: DataFrame
    current: DataFrame
    update_feed: DataFrame


def apply_route_requests(requests: DataFrame, route_log: DataFrame) -> RouteRequestOutcome:
    """Apply add and update requests to the log.

    ``written`` holds one row per accepted request (``change`` is ``insert``
    or ``update``); ``rejected`` the others with a reason.  The written rows
    are appended to the log, from which the current table and the update feed
    (restricted to the new rows) are derived, so there is no second write path.
    """
    cols = ["request_id", "route_id", *ROUTE_ATTRIBUTES, "ts"]
    inserts = add_routes(requests, route_log).withColumn("change", F.lit("insert"))
    decisions = update_routes(requests, route_log)
    updates = decisions.where(F.col("accepted")).select(*cols).withColumn("change", F.lit("update"))
    written = inserts.unionByName(updates)
    rejected = decisions.where(~F.col("accepted")).select(*cols, F.lit("update").alias("action"), "reason").unionByName(
        requests.where(~F.col("action").isin("add", "update") | F.col("action").isNull()).select(
            *cols, "action", F.lit("unknown_action").alias("reason")
        )
    )
    new_rows = append_to_log(route_log, written)
    return outcome_of(route_log, new_rows, written, rejected)


def outcome_of(route_log: DataFrame, new_rows: DataFrame, written: DataFrame, rejected: DataFrame) -> RouteRequestOutcome:
    """Everything that follows from the rows appended to the log.  The update
    feed is derived only for the routes the new rows touch."""
    log_cols = route_log.columns
    log = route_log.unionByName(new_rows.select(*log_cols))
    touched = new_rows.select("route_id").distinct()
    touched_log = route_log.join(touched, "route_id", "left_semi").unionByName(new_rows.select(*log_cols))
    feed = route_update_feed(touched_log).join(new_rows.select("seq"), "seq", "left_semi")
    return RouteRequestOutcome(
        written=written,
        rejected=rejected,
        new_log_rows=new_rows,
        log=log,
        current=current_routes(log),
        update_feed=feed,
    )
