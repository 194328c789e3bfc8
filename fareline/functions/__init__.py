"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from fareline.functions.columns import (
    guarded_occupancy,
    hour_start,
    occupancy,
    rounded_occupancy,
)

__all__ = [
    "guarded_occupancy",
    "hour_start",
    "occupancy",
    "rounded_occupancy",
]
