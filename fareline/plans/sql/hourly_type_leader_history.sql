-- After every typed trip, the busiest (type, clock hour) so far, first to reach it on ties.
WITH c AS (SELECT transport_type, time_bucket(INTERVAL 1 hour, ts) AS window_start, ts, seq,
                  count(*) OVER (PARTITION BY transport_type, time_bucket(INTERVAL 1 hour, ts) ORDER BY ts, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
           FROM trip_records WHERE transport_type IS NOT NULL)
SELECT ts, seq, arg_max(transport_type, (n, -epoch_us(ts), -seq)) OVER w AS transport_type,
       arg_max(window_start, (n, -epoch_us(ts), -seq)) OVER w AS window_start, max(n) OVER w AS trip_count
FROM c WINDOW w AS (ORDER BY ts, seq, n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
