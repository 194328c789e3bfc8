-- After every trip or route record, passengers so far over capacity records so far.
WITH u AS (
  SELECT 'trip' AS kind, 1 AS rnk, ts, seq, current_passengers AS p, 0 AS c FROM trip_records
  UNION ALL
  SELECT 'route', 0, ts, seq, 0, coalesce(capacity, 0) FROM route_records WHERE NOT deleted),
r AS (SELECT *, sum(p) OVER w AS s, sum(c) OVER w AS cap, sum(rnk) OVER w AS nt, sum(1 - rnk) OVER w AS nr
      FROM u WINDOW w AS (ORDER BY ts, rnk, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT kind, ts, seq, CASE WHEN cap > 0 THEN 100.0 * s / cap ELSE 0.0 END::DOUBLE AS occupancy_percentage
FROM r WHERE nt > 0 AND nr > 0
