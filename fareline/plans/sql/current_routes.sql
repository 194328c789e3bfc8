-- Latest row of every route id that is not a delete.
WITH l AS (SELECT route_id, arg_max_null(deleted, (ts, seq)) AS deleted, arg_max_null(origin, (ts, seq)) AS origin,
                  arg_max_null(destination, (ts, seq)) AS destination, arg_max_null(capacity, (ts, seq)) AS capacity,
                  arg_max_null(transport_type, (ts, seq)) AS transport_type,
                  arg_max_null(operator_name, (ts, seq)) AS operator_name, max(ts) AS ts
           FROM route_records WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT route_id, origin, destination, CAST(coalesce(capacity, 0) AS INTEGER) AS capacity, transport_type, operator_name, ts
FROM l WHERE NOT deleted
