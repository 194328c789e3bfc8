-- Occupancy sum and trip count per type per UTC clock hour.
SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, time_bucket(INTERVAL 1 hour, ts) + INTERVAL 1 hour AS window_end,
       transport_type,
       sum(CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity ELSE 0.0 END) AS occupancy_sum,
       count(*) AS trip_count
FROM trip_records WHERE transport_type IS NOT NULL GROUP BY 1, 2, 3
