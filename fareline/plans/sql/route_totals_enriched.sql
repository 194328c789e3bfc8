-- After every trip, its route id's running total with the route row in force where one exists.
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
run AS (SELECT *, sum(current_passengers) OVER (PARTITION BY route_id ORDER BY ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM tm)
SELECT route_id, ts, seq, CAST(total AS BIGINT) AS total_passengers, matched,
       CASE WHEN matched THEN rtype END AS route_transport_type,
       CASE WHEN matched THEN CAST(coalesce(rcapacity, 0) AS INTEGER) END AS route_capacity
FROM run
