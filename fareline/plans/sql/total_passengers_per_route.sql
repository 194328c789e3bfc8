-- Per route: running passenger total at its last matched trip, with that route row's type (brute-force as-of).
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trip_records WHERE route_id IS NOT NULL),
m AS (
  SELECT t.rid, any_value(t.route_id) AS route_id, any_value(t.ts) AS ts, any_value(t.seq) AS seq,
         arg_max_null(r.deleted, (r.ts, r.seq)) AS deleted,
         arg_max_null(r.transport_type, (r.ts, r.seq)) AS rtype, count(r.seq) AS n
  FROM t LEFT JOIN route_records r ON r.route_id = t.route_id AND r.ts <= t.ts
  GROUP BY t.rid),
last AS (SELECT route_id, arg_max_null(rtype, (ts, seq)) AS transport_type, max((ts, seq)) AS l
         FROM m WHERE n > 0 AND NOT deleted GROUP BY route_id)
SELECT l.route_id, l.transport_type, CAST(sum(t.current_passengers) AS BIGINT) AS total_passengers
FROM last l JOIN t ON t.route_id = l.route_id AND (t.ts, t.seq) <= l.l
GROUP BY l.route_id, l.transport_type
