-- Occupancy of every trip record, rounded to two decimals, 0.0 without seats.
SELECT trip_id, route_id, transport_type, ts, seq,
       CASE WHEN capacity > 0 THEN round(100.0 * current_passengers / capacity, 2) ELSE 0.0 END::DOUBLE AS occupancy_percentage
FROM trip_records
