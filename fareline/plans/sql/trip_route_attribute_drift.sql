-- Matched trips whose copied attributes differ from the route row in force.
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trip_records WHERE route_id IS NOT NULL),
m AS (
  SELECT t.rid, count(r.seq) AS n,
         arg_max_null(r.deleted, (r.ts, r.seq)) AS deleted, arg_max_null(r.seq, (r.ts, r.seq)) AS rseq,
         arg_max_null(r.origin, (r.ts, r.seq)) AS rorigin, arg_max_null(r.destination, (r.ts, r.seq)) AS rdestination,
         arg_max_null(r.capacity, (r.ts, r.seq)) AS rcapacity, arg_max_null(r.transport_type, (r.ts, r.seq)) AS rtype,
         arg_max_null(r.operator_name, (r.ts, r.seq)) AS roperator
  FROM t LEFT JOIN route_records r ON r.route_id = t.route_id AND r.ts <= t.ts
  GROUP BY t.rid),
tm AS (SELECT t.*, m.n, m.deleted, m.rseq, m.rorigin, m.rdestination, m.rcapacity, m.rtype, m.roperator,
              (m.n > 0 AND NOT m.deleted) AS matched
       FROM t JOIN m USING (rid)),
d AS (SELECT trip_id, route_id, ts, seq, list_filter([
        CASE WHEN transport_type IS DISTINCT FROM rtype THEN 'transport_type' END,
        CASE WHEN capacity IS DISTINCT FROM coalesce(rcapacity, 0) THEN 'capacity' END,
        CASE WHEN operator_name IS DISTINCT FROM roperator THEN 'operator_name' END,
        CASE WHEN origin IS DISTINCT FROM rorigin THEN 'origin' END,
        CASE WHEN destination IS DISTINCT FROM rdestination THEN 'destination' END], lambda x: x IS NOT NULL) AS differing
      FROM tm WHERE matched)
SELECT * FROM d WHERE len(differing) > 0
