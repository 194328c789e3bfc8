-- The passenger with the most trip records; on ties the one whose last trip is earliest.
WITH p AS (SELECT passenger_name, count(*) AS trip_count, max((ts, seq)) AS reached
           FROM trip_records WHERE passenger_name IS NOT NULL GROUP BY passenger_name)
SELECT passenger_name, trip_count FROM p ORDER BY trip_count DESC, reached LIMIT 1
