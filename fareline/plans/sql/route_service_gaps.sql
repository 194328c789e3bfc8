-- The longest time without a trip of every route, while it existed.
WITH lim AS (SELECT min(ts) AS s, max(ts) AS e FROM trip_records),
r AS (SELECT route_id, ts, seq, deleted, lag(deleted, 1, true) OVER (PARTITION BY route_id ORDER BY ts, seq) AS gone FROM route_records
      WHERE route_id IS NOT NULL),
turns AS (SELECT *, lead(ts) OVER (PARTITION BY route_id ORDER BY ts, seq) AS valid_to FROM r WHERE gone <> deleted),
spans AS (SELECT route_id, valid_to, greatest(ts, s) AS a, least(coalesce(valid_to, e), e) AS b FROM turns, lim
          WHERE NOT deleted AND greatest(ts, s) < least(coalesce(valid_to, e), e)),
t AS (SELECT DISTINCT route_id, ts, seq FROM trip_records),
served AS (SELECT spans.route_id, a, t.ts FROM spans JOIN t ON t.route_id = spans.route_id AND t.ts >= a AND t.ts <= b
           AND (valid_to IS NULL OR t.ts < valid_to)),
points AS (SELECT * FROM served UNION ALL SELECT route_id, a, a FROM spans UNION ALL SELECT route_id, a, b FROM spans),
gaps AS (SELECT route_id, ts, lag(ts) OVER (PARTITION BY route_id, a ORDER BY ts) AS previous FROM points)
SELECT route_id, previous AS gap_start, ts AS gap_end, (SELECT count(*) FROM served WHERE served.route_id = gaps.route_id) AS trip_count
FROM gaps WHERE previous IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY epoch_us(ts) - epoch_us(previous) DESC, previous) = 1
