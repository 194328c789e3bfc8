-- One row per metric series and clock hour.
WITH s AS (SELECT *, metric_type IN ('TotalPassengersPerRoute', 'AvailableSeatsPerRoute', 'OccupancyPercentagePerTrip') AS per_route,
                  metric_type IN ('AveragePassengersPerTransportType', 'TransportTypeWithMaxPassengers',
                                  'RoutesWithLeastOccupancyPerTransportType') AS per_type,
                  date_trunc('hour', ts) AS window_start, CASE WHEN NOT isnan(value) THEN value END AS number
           FROM metric_store)
SELECT metric_type, window_start, route_id, transport_type, passenger_name, count(*) OVER hour AS row_count, value AS last_value,
       min(number) OVER hour AS min_value, max(number) OVER hour AS max_value
FROM s WHERE NOT (per_route AND route_id IS NULL) AND NOT (per_type AND transport_type IS NULL)
WINDOW hour AS (PARTITION BY metric_type, CASE WHEN per_route THEN route_id END, CASE WHEN per_type THEN transport_type END, window_start)
QUALIFY row_number() OVER (PARTITION BY metric_type, CASE WHEN per_route THEN route_id END, CASE WHEN per_type THEN transport_type END,
                           window_start ORDER BY ts DESC, metric_id DESC) = 1
