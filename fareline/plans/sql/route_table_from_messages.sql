-- Current route table from the route topic: latest accepted message per route, deletes removed.
WITH m AS (SELECT *, value IS NULL AS del, json_extract_string(value, '$.capacity') AS cap FROM route_messages
           WHERE regexp_full_match(key, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(key) AS BIGINT) IS NOT NULL
             AND (value IS NULL OR (json_type(TRY_CAST(value AS JSON)) = 'OBJECT'))),
d AS (SELECT TRY_CAST(trim(key) AS BIGINT) AS route_id, del, "timestamp" AS ts, "offset" AS seq,
             json_extract_string(value, '$.origin') AS origin, json_extract_string(value, '$.destination') AS destination,
             coalesce(TRY_CAST(trunc(TRY_CAST(cap AS DOUBLE)) AS INTEGER), 0) AS capacity,
             json_extract_string(value, '$.transportType') AS transport_type,
             json_extract_string(value, '$.operatorName') AS operator_name FROM m),
l AS (SELECT route_id, arg_max_null(del, (ts, seq)) AS del, arg_max_null(origin, (ts, seq)) AS origin,
             arg_max_null(destination, (ts, seq)) AS destination, arg_max_null(capacity, (ts, seq)) AS capacity,
             arg_max_null(transport_type, (ts, seq)) AS transport_type, arg_max_null(operator_name, (ts, seq)) AS operator_name,
             max(ts) AS ts
      FROM d GROUP BY route_id)
SELECT route_id, origin, destination, capacity, transport_type, operator_name, ts FROM l WHERE NOT del
