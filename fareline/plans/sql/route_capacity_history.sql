-- Spans of one capacity per route, with the trips of every clock hour in them.
WITH l AS (SELECT route_id, ts, CASE WHEN NOT deleted THEN coalesce(capacity, 0) END AS capacity FROM route_records
           WHERE route_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY route_id, ts ORDER BY seq DESC) = 1),
b AS (SELECT *, lag(capacity) OVER w AS before, row_number() OVER w AS n FROM l WINDOW w AS (PARTITION BY route_id ORDER BY ts)),
c AS (SELECT route_id, capacity, ts AS valid_from, lead(ts) OVER (PARTITION BY route_id ORDER BY ts) AS valid_to
      FROM b WHERE n = 1 OR before IS DISTINCT FROM capacity)
SELECT c.route_id, c.capacity, c.valid_from, c.valid_to, time_bucket(INTERVAL 1 hour, t.ts) AS window_start, count(t.ts) AS trip_count,
       CAST(coalesce(sum(t.current_passengers), 0) AS BIGINT) AS passengers, CAST(count(t.ts) * c.capacity AS BIGINT) AS seats_offered
FROM c LEFT JOIN trip_records t ON t.route_id = c.route_id AND t.ts >= c.valid_from AND (c.valid_to IS NULL OR t.ts < c.valid_to)
WHERE c.capacity IS NOT NULL GROUP BY 1, 2, 3, 4, 5
