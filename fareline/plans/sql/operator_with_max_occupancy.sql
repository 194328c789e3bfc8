-- Highest single-trip occupancy, labelled global (empty and 0.0 when not above zero).
WITH m AS (SELECT max(100.0::DOUBLE * current_passengers / capacity) AS m, count(*) AS n
           FROM trip_records WHERE operator_name IS NOT NULL AND capacity > 0)
SELECT CASE WHEN m > 0 THEN 'global' ELSE '' END AS operator_label,
       CASE WHEN m > 0 THEN m ELSE 0.0 END::DOUBLE AS max_occupancy
FROM m WHERE n > 0
