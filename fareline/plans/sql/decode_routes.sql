-- Typed route change records from route messages with an integer key; a NULL value is a delete.
WITH m AS (SELECT *, value IS NULL AS del, json_extract_string(value, '$.capacity') AS cap FROM route_messages
           WHERE regexp_full_match(key, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(key) AS BIGINT) IS NOT NULL
             AND (value IS NULL OR (json_type(TRY_CAST(value AS JSON)) = 'OBJECT')))
SELECT TRY_CAST(trim(key) AS BIGINT) AS route_id,
       CASE WHEN NOT del THEN json_extract_string(value, '$.origin') END AS origin,
       CASE WHEN NOT del THEN json_extract_string(value, '$.destination') END AS destination,
       CASE WHEN NOT del THEN coalesce(TRY_CAST(trunc(TRY_CAST(cap AS DOUBLE)) AS INTEGER), 0) END AS capacity,
       CASE WHEN NOT del THEN json_extract_string(value, '$.transportType') END AS transport_type,
       CASE WHEN NOT del THEN json_extract_string(value, '$.operatorName') END AS operator_name,
       "timestamp" AS ts, "offset" AS seq, del AS deleted
FROM m
