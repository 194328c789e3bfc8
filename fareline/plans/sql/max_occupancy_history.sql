-- After every trip with an operator and seats, the highest occupancy so far.
WITH r AS (SELECT ts, seq, max(100.0::DOUBLE * current_passengers / capacity) OVER (ORDER BY ts, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
           FROM trip_records WHERE operator_name IS NOT NULL AND capacity > 0)
SELECT ts, seq, CASE WHEN m > 0 THEN 'global' ELSE '' END AS operator_label,
       CASE WHEN m > 0 THEN m ELSE 0.0 END::DOUBLE AS max_occupancy
FROM r
