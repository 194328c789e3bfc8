-- Update requests accepted when their route exists just before them, in the log or through an earlier add.
WITH m AS (SELECT coalesce(max(route_id), 0) AS largest FROM route_records),
fresh AS (SELECT request_id, row_number() OVER (ORDER BY ts, request_id) AS k FROM route_requests WHERE action = 'add' AND route_id IS NULL),
entries AS (SELECT route_id, ts, 0 AS stage, seq, deleted FROM route_records
            UNION ALL
            SELECT coalesce(r.route_id, m.largest + f.k), r.ts, 1, r.request_id, false
            FROM route_requests r CROSS JOIN m LEFT JOIN fresh f USING (request_id) WHERE r.action = 'add'),
u AS (SELECT * FROM route_requests WHERE action = 'update'),
d AS (SELECT u.request_id, count(e.seq) AS n, arg_max_null(e.deleted, (e.ts, e.stage, e.seq)) AS deleted
      FROM u LEFT JOIN entries e ON e.route_id = u.route_id AND (e.ts, e.stage, e.seq) < (u.ts, 1, u.request_id) GROUP BY u.request_id)
SELECT u.request_id, u.route_id, coalesce(d.n > 0 AND NOT d.deleted, false) AS accepted, u.origin, u.destination, u.capacity,
       u.transport_type, u.operator_name, u.ts
FROM u JOIN d USING (request_id)
