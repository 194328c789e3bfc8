-- Typed trips from trip messages whose value is one JSON object.
WITH m AS (SELECT *, json_extract_string(value, '$.routeId') AS rid, json_extract_string(value, '$.capacity') AS cap,
                  json_extract_string(value, '$.currentPassengers') AS pas
           FROM trip_messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
SELECT json_extract_string(value, '$.tripId') AS trip_id,
       CASE WHEN regexp_full_match(rid, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rid) AS BIGINT) END AS route_id,
       json_extract_string(value, '$.origin') AS origin, json_extract_string(value, '$.destination') AS destination,
       json_extract_string(value, '$.transportType') AS transport_type,
       json_extract_string(value, '$.operatorName') AS operator_name,
       coalesce(TRY_CAST(trunc(TRY_CAST(cap AS DOUBLE)) AS INTEGER), 0) AS capacity,
       coalesce(TRY_CAST(trunc(TRY_CAST(pas AS DOUBLE)) AS INTEGER), 0) AS current_passengers,
       json_extract_string(value, '$.passengerName') AS passenger_name,
       "timestamp" AS ts, "partition", "offset"
FROM m
