-- Route rows that really change a live route.
WITH p AS (SELECT *, lag(deleted) OVER w AS p_deleted, lag(origin) OVER w AS p_origin,
                  lag(destination) OVER w AS p_destination, lag(capacity) OVER w AS p_capacity,
                  lag(transport_type) OVER w AS p_type, lag(operator_name) OVER w AS p_operator,
                  lag(seq) OVER w AS p_seq
           FROM route_records WHERE route_id IS NOT NULL WINDOW w AS (PARTITION BY route_id ORDER BY ts, seq))
SELECT seq, route_id, origin, destination, capacity, transport_type, operator_name, ts FROM p
WHERE NOT deleted AND p_seq IS NOT NULL AND NOT p_deleted
  AND (origin IS DISTINCT FROM p_origin OR destination IS DISTINCT FROM p_destination OR capacity IS DISTINCT FROM p_capacity
       OR transport_type IS DISTINCT FROM p_type OR operator_name IS DISTINCT FROM p_operator)
