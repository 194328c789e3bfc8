-- Operator of the most occupied trip, earliest on ties.
SELECT operator_name, 100.0::DOUBLE * current_passengers / capacity AS max_occupancy
FROM trip_records WHERE operator_name IS NOT NULL AND capacity > 0
ORDER BY max_occupancy DESC, ts, seq LIMIT 1
