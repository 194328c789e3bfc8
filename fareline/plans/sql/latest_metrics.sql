-- The newest row of every metric series.
WITH s AS (SELECT *, metric_type IN ('TotalPassengersPerRoute', 'AvailableSeatsPerRoute', 'OccupancyPercentagePerTrip') AS per_route,
                  metric_type IN ('AveragePassengersPerTransportType', 'TransportTypeWithMaxPassengers',
                                  'RoutesWithLeastOccupancyPerTransportType') AS per_type
           FROM metric_store)
SELECT metric_id, metric_type, value, ts, route_id, transport_type, operator_name, passenger_name
FROM s WHERE NOT (per_route AND route_id IS NULL) AND NOT (per_type AND transport_type IS NULL)
QUALIFY row_number() OVER (PARTITION BY metric_type, CASE WHEN per_route THEN route_id END, CASE WHEN per_type THEN transport_type END
                           ORDER BY ts DESC, metric_id DESC) = 1
