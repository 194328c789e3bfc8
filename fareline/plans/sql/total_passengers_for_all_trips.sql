-- Passengers summed per route id of the trip records.
SELECT route_id, CAST(sum(current_passengers) AS BIGINT) AS total_passengers
FROM trip_records WHERE route_id IS NOT NULL GROUP BY route_id
