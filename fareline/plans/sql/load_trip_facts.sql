-- Each trip once, from its earliest message, with its route as it then stood.
WITH m AS (SELECT *, json_extract_string(value, '$.tripId') AS trip_id, json_extract_string(value, '$.routeId') AS rid
           FROM trip_messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT' AND json_type(value, '$.tripId') = 'VARCHAR'
           QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY "timestamp", "partition", "offset") = 1),
t AS (SELECT *, CASE WHEN regexp_full_match(rid, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rid) AS BIGINT) END AS route_id FROM m),
r AS (SELECT *, TRY_CAST(trim(key) AS BIGINT) AS route_id FROM route_messages
      WHERE regexp_full_match(key, '\s*[+-]?[0-9]+\s*') AND (value IS NULL OR json_type(TRY_CAST(value AS JSON)) = 'OBJECT')),
j AS (SELECT t.trip_id, t.route_id, t."timestamp" AS ts, t.value AS own, r.value IS NOT NULL AS known,
             CASE WHEN r.value IS NOT NULL THEN r.value ELSE t.value END AS v
      FROM t LEFT JOIN r ON r.route_id = t.route_id AND r."timestamp" <= t."timestamp"
      QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY r."timestamp" DESC NULLS LAST, r."offset" DESC, r."partition" DESC) = 1)
SELECT trip_id, route_id, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trip_date, known AS route_known,
       json_extract_string(v, '$.origin') AS origin, json_extract_string(v, '$.destination') AS destination,
       json_extract_string(v, '$.transportType') AS transport_type, json_extract_string(v, '$.operatorName') AS operator_name,
       coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(v, '$.capacity') AS DOUBLE)) AS INTEGER), 0) AS capacity,
       coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(own, '$.currentPassengers') AS DOUBLE)) AS INTEGER), 0) AS passengers,
       json_extract_string(own, '$.passengerName') AS passenger_name
FROM j
