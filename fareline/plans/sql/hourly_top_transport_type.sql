-- For every clock hour, the type with the most trips; on ties the one that reached the count first.
WITH p AS (SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, transport_type, count(*) AS trip_count,
                  max((ts, seq)) AS reached
           FROM trip_records WHERE transport_type IS NOT NULL GROUP BY 1, 2)
SELECT window_start, arg_min(transport_type, (-trip_count, reached)) AS transport_type, max(trip_count) AS trip_count
FROM p GROUP BY window_start
