"""Occupancy, record order and clock-hour expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "1 hour"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupancy(passengers: str | Column = "current_passengers", capacity: str | Column = "capacity") -> Column:
    """100 * passengers / capacity in double arithmetic; NULL when capacity <= 0.

    Trips without seats have no defined occupancy, so the metrics that rank
    trips by occupancy leave them out by filtering on NULL.
    """
    p, c = _col(passengers), _col(capacity)
    return F.when(c > 0, F.lit(100.0) * p / c)


def guarded_occupancy(passengers: str | Column = "current_passengers", capacity: str | Column = "capacity") -> Column:
    """Occupancy with 0.0 for trips whose capacity is not positive."""
    return F.coalesce(occupancy(passengers, capacity), F.lit(0.0))


def rounded_occupancy(passengers: str | Column = "current_passengers", capacity: str | Column = "capacity") -> Column:
    """Occupancy rounded half up to two decimals; 0.0 without seats."""
    return F.coalesce(F.round(occupancy(passengers, capacity), 2), F.lit(0.0))


def hour_start(ts: str | Column = "ts") -> Column:
    """Start of the epoch-aligned UTC clock hour holding ts."""
    return F.window(_col(ts), HOUR)["start"]
