-- Validity interval of every non-delete route row.
WITH n AS (SELECT *, lead(ts) OVER (PARTITION BY route_id ORDER BY ts, seq) AS valid_to FROM route_records
           WHERE route_id IS NOT NULL)
SELECT seq, route_id, origin, destination, CAST(coalesce(capacity, 0) AS INTEGER) AS capacity, transport_type,
       operator_name, ts AS valid_from, valid_to
FROM n WHERE NOT deleted
