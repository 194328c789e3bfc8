-- Trips with no route row in force, with the reason.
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
known AS (SELECT DISTINCT route_id FROM route_records WHERE route_id IS NOT NULL)
SELECT trip_id, tm.route_id, ts, seq,
       CASE WHEN n > 0 THEN 'deleted' WHEN k.route_id IS NOT NULL THEN 'not_yet' ELSE 'unknown_route' END AS reason
FROM tm LEFT JOIN known k ON k.route_id = tm.route_id WHERE NOT matched
