-- After every typed trip, its type's running passenger sum and the peak so far.
WITH r AS (
  SELECT transport_type, ts, seq,
         sum(current_passengers) OVER w AS running_passengers, count(*) OVER w AS step
  FROM trip_records WHERE transport_type IS NOT NULL
  WINDOW w AS (PARTITION BY transport_type ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT transport_type, ts, seq, CAST(running_passengers AS BIGINT) AS running_passengers,
       CAST(max(running_passengers) OVER (PARTITION BY transport_type ORDER BY ts, seq, step
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS peak_passengers
FROM r
