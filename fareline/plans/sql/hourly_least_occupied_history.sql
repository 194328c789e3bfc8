-- After every typed trip, the lowest running occupancy sum so far of any (type, clock hour).
WITH t AS (SELECT transport_type, time_bucket(INTERVAL 1 hour, ts) AS window_start, ts, seq,
                  CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity ELSE 0.0 END AS occ
           FROM trip_records WHERE transport_type IS NOT NULL),
c AS (SELECT *, sum(occ) OVER w AS s, count(*) OVER w AS step FROM t
      WINDOW w AS (PARTITION BY transport_type, window_start ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT ts, seq, arg_min(transport_type, (s, ts, seq)) OVER w AS transport_type,
       arg_min(window_start, (s, ts, seq)) OVER w AS window_start, min(s) OVER w AS occupancy_sum
FROM c WINDOW w AS (ORDER BY ts, seq, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
