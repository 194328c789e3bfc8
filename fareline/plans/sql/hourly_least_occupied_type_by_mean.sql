-- For every clock hour, the type with the lowest mean occupancy; on ties the one whose first trip is earliest.
WITH p AS (SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, transport_type,
                  avg(CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity ELSE 0.0 END) AS mean_occupancy,
                  min((ts, seq)) AS first
           FROM trip_records WHERE transport_type IS NOT NULL GROUP BY 1, 2)
SELECT window_start, arg_min(transport_type, (mean_occupancy, first)) AS transport_type, min(mean_occupancy) AS mean_occupancy
FROM p GROUP BY window_start
