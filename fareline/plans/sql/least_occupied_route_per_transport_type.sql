-- Per matched route type, the route and occupancy of the emptiest matched trip, earliest on ties.
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trip_records WHERE route_id IS NOT NULL),
m AS (
  SELECT t.rid, any_value(t.route_id) AS route_id, any_value(t.ts) AS ts, any_value(t.seq) AS seq,
         any_value(t.capacity) AS capacity, any_value(t.current_passengers) AS p,
         arg_max_null(r.deleted, (r.ts, r.seq)) AS deleted,
         arg_max_null(r.transport_type, (r.ts, r.seq)) AS rtype, count(r.seq) AS n
  FROM t LEFT JOIN route_records r ON r.route_id = t.route_id AND r.ts <= t.ts
  GROUP BY t.rid),
p AS (SELECT rtype, route_id, ts, seq, 100.0::DOUBLE * p / capacity AS occ FROM m
      WHERE n > 0 AND NOT deleted AND capacity > 0 AND rtype IS NOT NULL)
SELECT rtype AS transport_type, arg_min(route_id, (occ, ts, seq)) AS route_id, min(occ) AS occupancy_percentage
FROM p GROUP BY rtype
