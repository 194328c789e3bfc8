-- Route id, type and occupancy read straight from raw trip JSON.
WITH m AS (SELECT *, coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS ok FROM trip_messages),
f AS (SELECT "partition", "offset", ok,
             CASE WHEN ok THEN coalesce(json_extract_string(value, '$.route_id'), json_extract_string(value, '$.routeId')) END AS route_id,
             CASE WHEN ok THEN json_extract_string(value, '$.transportType') END AS transport_type,
             CASE WHEN ok THEN json_extract_string(value, '$.capacity') END AS c_text,
             CASE WHEN ok THEN json_extract_string(value, '$.currentPassengers') END AS p_text
      FROM m),
n AS (SELECT *, coalesce(TRY_CAST(trunc(TRY_CAST(c_text AS DOUBLE)) AS INTEGER), 0) AS c,
                coalesce(TRY_CAST(trunc(TRY_CAST(p_text AS DOUBLE)) AS INTEGER), 0) AS p FROM f)
SELECT "partition", "offset", route_id, transport_type,
       CASE WHEN c_text IS NULL OR p_text IS NULL OR c = 0 THEN 0.0 ELSE p::DOUBLE / c * 100.0 END AS occupancy
FROM n
