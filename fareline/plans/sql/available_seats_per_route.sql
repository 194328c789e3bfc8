-- Latest capacity and type of every route whose latest row is not a delete.
WITH l AS (
  SELECT route_id, arg_max_null(deleted, (ts, seq)) AS deleted, arg_max_null(capacity, (ts, seq)) AS capacity,
         arg_max_null(transport_type, (ts, seq)) AS transport_type
  FROM route_records WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT route_id, transport_type, CAST(coalesce(capacity, 0) AS INTEGER) AS capacity FROM l WHERE NOT deleted
