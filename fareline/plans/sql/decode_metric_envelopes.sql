-- Typed metric rows from the envelopes of the mixed results topic.
WITH j AS (SELECT *, TRY_CAST(value AS JSON) AS jv FROM result_messages),
m AS (SELECT *, json_extract(jv, '$.payload') AS p FROM j WHERE json_type(jv) = 'OBJECT'),
q AS (SELECT *, json_extract_string(p, '$.timestamp') AS t_text, json_extract_string(p, '$.value') AS v_text,
             json_type(p, '$.value') AS v_type FROM m WHERE json_type(p) = 'OBJECT')
SELECT json_extract_string(p, '$.metricid') AS metric_id, json_extract_string(p, '$.metrictype') AS metric_type,
       CAST(v_text AS DOUBLE) AS value, strptime(t_text, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts,
       TRY_CAST(json_extract_string(p, '$.routeid') AS BIGINT) AS route_id,
       json_extract_string(p, '$.transporttype') AS transport_type, json_extract_string(p, '$.operatorname') AS operator_name,
       json_extract_string(p, '$.passengername') AS passenger_name, json_extract_string(p, '$.unit') AS unit,
       "partition", "offset"
FROM q
WHERE json_type(p, '$.metricid') = 'VARCHAR' AND json_type(p, '$.metrictype') = 'VARCHAR'
  AND (v_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (v_type = 'VARCHAR' AND v_text IN ('NaN', 'Infinity', '-Infinity')))
  AND regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(t_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
