-- Point lookup of the smallest stored id, written in upper case.
SELECT metric_id, metric_type, value, ts, route_id, transport_type, operator_name, passenger_name FROM metric_store
WHERE lower(metric_id) = lower((SELECT upper(min(metric_id)) FROM metric_store))
