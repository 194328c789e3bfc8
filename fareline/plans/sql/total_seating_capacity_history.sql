-- After every non-delete route record, capacity summed over all such records so far.
SELECT seq, ts, CAST(sum(coalesce(capacity, 0)) OVER (ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS total_capacity
FROM route_records WHERE NOT deleted
