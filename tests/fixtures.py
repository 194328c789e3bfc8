"""Small hand-built inputs.  The names, places and operators are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareline import schemas


def at(hh: int, mm: int, ss: int = 0, day: int = 1) -> datetime:
    return datetime(2024, 1, day, hh, mm, ss)


def route_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, ts, route_id, capacity, transport_type[, deleted])."""
    full = []
    for r in rows:
        seq, ts, rid, cap, ttype = r[:5]
        deleted = r[5] if len(r) > 5 else False
        if deleted:
            full.append((rid, None, None, None, None, None, ts, seq, True))
        else:
            full.append((rid, "CityA", "CityD", cap, ttype, "Operator1", ts, seq, False))
    return spark.createDataFrame(full, schemas.ROUTE)


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, ts, trip_id, route_id, transport_type, operator_name, capacity, current_passengers, passenger_name)."""
    full = [(tid, rid, "CityA", "CityD", ttype, op, cap, p, name, ts, seq) for seq, ts, tid, rid, ttype, op, cap, p, name in rows]
    return spark.createDataFrame(full, schemas.TRIP)


GOLDEN_ROUTES = [
    (1, at(8, 0), 1, 100, "Bus"),
    (2, at(8, 1), 2, 50, "Train"),
    (3, at(8, 30), 1, 100, "Bus"),
    (4, at(8, 50), 3, 10, "Taxi"),
    (5, at(9, 10), 2, 80, "Metro"),
]

GOLDEN_TRIPS = [
    (1, at(8, 5), "t1", 1, "Bus", "Operator1", 100, 40, "Passenger1"),
    (2, at(8, 10), "t2", 2, "Train", "Operator2", 50, 10, "Passenger2"),
    (3, at(8, 40), "t3", 1, "Bus", "Operator1", 100, 5, "Passenger2"),
    (4, at(8, 45), "t4", 3, "Taxi", "Operator3", 10, 9, "Passenger1"),
    (5, at(8, 59, 59), "t5", 2, "Train", "Operator2", 50, 25, "Passenger3"),
    (6, at(9, 0), "t6", 3, "Taxi", "Operator3", 10, 3, "Passenger2"),
    (7, at(9, 20), "t7", 2, "Metro", "Operator2", 80, 20, "Passenger1"),
    (8, at(9, 30), "t8", 9, "Scooter", "Operator1", 32, 9, "Passenger3"),
]
