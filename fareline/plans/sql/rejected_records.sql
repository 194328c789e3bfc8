-- Trip and route messages that cannot be decoded.
SELECT 'trips' AS topic, "partition", "offset", "timestamp", key, value FROM trip_messages
WHERE NOT coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false)
UNION ALL
SELECT 'routes', "partition", "offset", "timestamp", key, value FROM route_messages
WHERE NOT (coalesce(regexp_full_match(key, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(key) AS BIGINT) IS NOT NULL, false)
           AND (value IS NULL OR coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false)))
