-- After every named trip, the passenger with the most trips so far, first to reach it on ties.
WITH c AS (SELECT passenger_name, ts, seq, count(*) OVER (PARTITION BY passenger_name ORDER BY ts, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
           FROM trip_records WHERE passenger_name IS NOT NULL)
SELECT ts, seq, arg_max(passenger_name, (n, -epoch_us(ts), -seq)) OVER w AS passenger_name, max(n) OVER w AS trip_count
FROM c WINDOW w AS (ORDER BY ts, seq, n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
