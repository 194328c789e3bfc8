-- Every stored row of the per-route passenger metric.
SELECT metric_id, metric_type, value, ts, route_id, transport_type, operator_name, passenger_name FROM metric_store
WHERE metric_type = 'TotalPassengersPerRoute'
