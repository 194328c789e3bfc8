-- Capacity summed over the current routes.
WITH l AS (SELECT route_id, arg_max_null(deleted, (ts, seq)) AS deleted, arg_max_null(capacity, (ts, seq)) AS capacity
           FROM route_records WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT CAST(sum(coalesce(capacity, 0)) AS BIGINT) AS total_capacity FROM l WHERE NOT deleted HAVING count(*) > 0
