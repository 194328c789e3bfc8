"""fareline: transit stream analytics on Spark DataFrames.

Trips and a changing route table go in; passenger totals, seating capacity,
occupancy, per-type averages, leaders and hourly rankings come out, each as a
final value, as a per-record history and as a Structured Streaming query.
"""

__version__ = "0.1.0"
