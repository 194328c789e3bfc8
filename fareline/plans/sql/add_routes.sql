-- Add requests, new ids after the largest route id in request order.
WITH a AS (SELECT * FROM route_requests WHERE action = 'add'),
fresh AS (SELECT request_id, (SELECT coalesce(max(route_id), 0) FROM route_records) + row_number() OVER (ORDER BY ts, request_id) AS route_id,
                 origin, destination, capacity, transport_type, operator_name, ts
          FROM a WHERE route_id IS NULL)
SELECT * FROM fresh
UNION ALL
SELECT request_id, route_id, origin, destination, capacity, transport_type, operator_name, ts FROM a WHERE route_id IS NOT NULL
