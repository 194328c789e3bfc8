-- Highest trip count of any (type, clock hour); ties to the pair that reached it first.
WITH p AS (SELECT transport_type, time_bucket(INTERVAL 1 hour, ts) AS window_start, count(*) AS trip_count,
                  max((ts, seq)) AS reached
           FROM trip_records WHERE transport_type IS NOT NULL GROUP BY 1, 2)
SELECT transport_type, window_start, trip_count FROM p ORDER BY trip_count DESC, reached LIMIT 1
