-- Trips, passengers, seats and different routes for every origin and destination.
SELECT origin, destination, count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS passengers,
       CAST(sum(capacity) AS BIGINT) AS seats, count(DISTINCT route_id) AS route_count
FROM trip_records WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2
