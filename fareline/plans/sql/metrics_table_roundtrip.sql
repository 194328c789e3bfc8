-- The metrics table read back after storing every stored row.
SELECT metric_id, metric_type, value, ts, route_id, transport_type, operator_name, passenger_name FROM metric_store
