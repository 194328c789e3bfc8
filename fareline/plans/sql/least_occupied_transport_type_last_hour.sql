-- Lowest running occupancy sum of any (type, clock hour) at any step, earliest on ties.
WITH t AS (
  SELECT transport_type, time_bucket(INTERVAL 1 hour, ts) AS window_start, ts, seq,
         CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity ELSE 0.0 END AS occ
  FROM trip_records WHERE transport_type IS NOT NULL),
r AS (SELECT *, sum(occ) OVER (PARTITION BY transport_type, window_start ORDER BY ts, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS occupancy_sum FROM t)
SELECT transport_type, window_start, occupancy_sum FROM r ORDER BY occupancy_sum, ts, seq LIMIT 1
