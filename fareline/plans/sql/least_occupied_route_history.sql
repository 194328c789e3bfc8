-- After every participating matched trip, the emptiest such trip so far of its route type.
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
p AS (SELECT rtype AS transport_type, ts, seq, route_id, 100.0::DOUBLE * current_passengers / capacity AS occ
      FROM tm WHERE matched AND capacity > 0 AND rtype IS NOT NULL)
SELECT transport_type, ts, seq,
       arg_min(route_id, (occ, ts, seq)) OVER w AS route_id, min(occ) OVER w AS occupancy_percentage
FROM p WINDOW w AS (PARTITION BY transport_type ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
