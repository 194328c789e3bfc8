-- The type with the most passengers; on ties the one whose running total reached it first.
WITH r AS (
  SELECT transport_type, ts, seq, sum(current_passengers) OVER (PARTITION BY transport_type ORDER BY ts, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(current_passengers) OVER (PARTITION BY transport_type) AS total
  FROM trip_records WHERE transport_type IS NOT NULL),
f AS (SELECT transport_type, total, min((ts, seq)) AS reached FROM r WHERE run = total GROUP BY 1, 2)
SELECT transport_type, CAST(total AS BIGINT) AS total_passengers FROM f ORDER BY total DESC, reached LIMIT 1
