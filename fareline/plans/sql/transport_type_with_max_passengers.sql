-- Per type, the peak of its running passenger sum.
WITH r AS (
  SELECT transport_type, sum(current_passengers) OVER (PARTITION BY transport_type ORDER BY ts, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM trip_records WHERE transport_type IS NOT NULL)
SELECT transport_type, CAST(max(run) AS BIGINT) AS peak_passengers FROM r GROUP BY transport_type
