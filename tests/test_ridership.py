"""Small hand-written inputs for the ridership reports and the trip table.  All rows are made up."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from fareline import schemas
from fareline.plans import ridership, trip_facts


def at(hour: int) -> datetime:
    return datetime(2024, 5, 1, hour)


def trips_at(spark, hours, route_id=7):
    rows = [("t", route_id, None, None, "Bus", "Op", 10, 4, "Ann", at(h), seq) for seq, h in enumerate(hours)]
    return spark.createDataFrame(rows, schemas.TRIP)


def log_at(spark, *steps):
    """Route rows from ``(route_id, hour, deleted)``."""
    columns = {"capacity": 10, "transport_type": "Bus"}
    rows = [
        {"route_id": r, "ts": at(h), "seq": i, "deleted": d, **({} if d else columns)} for i, (r, h, d) in enumerate(steps)
    ]
    names = schemas.ROUTE.names
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schemas.ROUTE)


def gaps(trips, log):
    rows = ridership.route_service_gaps(trips, log).collect()
    return {r.route_id: (r.gap_start.hour, r.gap_end.hour, r.trip_count) for r in rows}


def test_gaps_end_with_a_route_and_ignore_trips_outside_it(spark):
    log = log_at(spark, (7, 2, False), (7, 4, False), (7, 8, True), (7, 15, False), (8, 0, False), (9, 21, False))
    got = gaps(trips_at(spark, [1, 3, 3, 8, 10, 16, 20]), log)
    # route 7 exists from 2 to 8, which leaves out the trip at 8, and from 15 to the last trip
    assert got == {7: (3, 8, 4), 8: (1, 20, 0)}


def test_gaps_take_the_earliest_of_equal_ones(spark):
    assert gaps(trips_at(spark, [0, 5, 10]), log_at(spark, (7, 0, False))) == {7: (0, 5, 3)}


def test_reports_of_no_trips_are_empty(spark):
    none = trips_at(spark, [1]).where(F.lit(False))
    assert ridership.ridership_report(none).count() == 0
    assert ridership.route_service_gaps(none, log_at(spark, (7, 0, False))).count() == 0


def test_subtotals_count_a_passenger_once(spark):
    trips = trips_at(spark, [1, 2, 3]).withColumn("operator_name", F.when(F.col("seq") > 0, F.lit("Op")))
    got = {(r.grouped_by, r.operator_name): (r.trip_count, r.distinct_passengers) for r in
           ridership.ridership_report(trips.unionByName(trips)).where(F.col("grouped_by").isin("", "operator_name")).collect()}
    assert got == {("", None): (3, 1), ("operator_name", None): (1, 1), ("operator_name", "Op"): (2, 1)}


def message(offset, key, value, hour=1):
    return (key, value if value is None or isinstance(value, str) else json.dumps(value), at(hour), 0, offset)


def test_repeated_loads_add_each_trip_once(spark):
    folder = tempfile.mkdtemp(prefix="fareline-facts-")
    trips = [
        message(1, "7", {"tripId": "a", "routeId": 7, "origin": "own", "capacity": "12.9"}, hour=3),
        message(2, "7", {"tripId": "a", "routeId": 7, "origin": "later"}, hour=4),
        message(3, "7", {"tripId": 5, "routeId": 7}),
        message(4, "7", "{"),
        message(5, None, {"tripId": "b", "routeId": "R-1", "origin": "own"}, hour=5),
    ]
    routes = [message(1, "7", {"origin": "route", "capacity": 30}, hour=2), message(2, "7", None, hour=4), message(3, "x", {})]
    routes = spark.createDataFrame(routes, schemas.MESSAGE)

    def load(rows):
        table = trip_facts.load_trip_facts(spark, spark.createDataFrame(rows, schemas.MESSAGE), routes, folder)
        return {r.trip_id: (r.route_known, r.origin, r.capacity) for r in table.collect()}, table.count()

    first = {"a": (True, "route", 30), "b": (False, "own", 0)}
    assert load(trips) == (first, 2)
    assert load(trips) == (first, 2)
    more = [*trips, message(6, "7", {"tripId": "c", "routeId": 7, "capacity": "12.9"}, hour=4)]
    assert load(more) == (first | {"c": (False, None, 12)}, 3)
    assert spark.read.parquet(f"{folder}/rejected").count() == 3
