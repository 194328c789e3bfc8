-- Highest single-trip occupancy per operator, trips with seats only.
SELECT operator_name, max(100.0::DOUBLE * current_passengers / capacity) AS max_occupancy
FROM trip_records WHERE operator_name IS NOT NULL AND capacity > 0 GROUP BY 1
