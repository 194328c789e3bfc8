"""Fixed record schemas.  Nothing is inferred: every source binds to these."""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_FIELDS = [
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("transport_type", T.StringType()),
    T.StructField("operator_name", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("current_passengers", T.IntegerType()),
    T.StructField("passenger_name", T.StringType()),
]
TRIP = T.StructType(TRIP_FIELDS + [T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType())])

ROUTE_ATTRIBUTES = ["origin", "destination", "capacity", "transport_type", "operator_name"]
ROUTE = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("transport_type", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

# Kafka-shaped message rows: the topic stand-in for trips, routes and results.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

METRIC = T.StructType(
    [
        T.StructField("metric_id", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("transport_type", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("passenger_name", T.StringType()),
    ]
)
METRIC_COLUMNS = [f.name for f in METRIC.fields]

ROUTE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("transport_type", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# The thirteen metric names, as stored in metric_type.
TOTAL_PASSENGERS_PER_ROUTE = "TotalPassengersPerRoute"
AVAILABLE_SEATS_PER_ROUTE = "AvailableSeatsPerRoute"
OCCUPANCY_PERCENTAGE_PER_TRIP = "OccupancyPercentagePerTrip"
TOTAL_PASSENGERS_FOR_ALL_TRIPS = "TotalPassengersForAllTrips"
TOTAL_SEATING_CAPACITY = "TotalSeatingCapacityForAllRoutes"
TOTAL_OCCUPANCY_PERCENTAGE = "TotalOccupancyPercentageForAllRoutes"
AVERAGE_PASSENGERS_PER_TYPE = "AveragePassengersPerTransportType"
TYPE_WITH_MAX_PASSENGERS = "TransportTypeWithMaxPassengers"
LEAST_OCCUPIED_ROUTE_PER_TYPE = "RoutesWithLeastOccupancyPerTransportType"
OPERATOR_WITH_MAX_OCCUPANCY = "OperatorWithMaxOccupancy"
PASSENGER_WITH_MOST_TRIPS = "PassengerWithMostTrips"
MOST_USED_TYPE_LAST_HOUR = "MostUsedTransportTypeInLastHour"
LEAST_OCCUPIED_TYPE_LAST_HOUR = "LeastOccupiedTransportTypeInLastHour"
