-- Route rows written by the accepted add and update requests.
WITH a AS (SELECT * FROM route_requests WHERE action = 'add'),
adds AS (SELECT request_id, (SELECT coalesce(max(route_id), 0) FROM route_records) + row_number() OVER (ORDER BY ts, request_id) AS route_id,
                origin, destination, capacity, transport_type, operator_name, ts
         FROM a WHERE route_id IS NULL
         UNION ALL
         SELECT request_id, route_id, origin, destination, capacity, transport_type, operator_name, ts FROM a WHERE route_id IS NOT NULL),
u AS (SELECT * FROM route_requests WHERE action = 'update'),
m AS (SELECT u.request_id, count(r.seq) AS n, arg_max_null(r.deleted, (r.ts, r.seq)) AS deleted
      FROM u LEFT JOIN route_records r ON r.route_id = u.route_id AND r.ts <= u.ts GROUP BY u.request_id)
SELECT *, 'insert' AS change FROM adds
UNION ALL
SELECT u.request_id, u.route_id, u.origin, u.destination, u.capacity, u.transport_type, u.operator_name, u.ts, 'update'
FROM u JOIN m USING (request_id) WHERE m.n > 0 AND NOT m.deleted
