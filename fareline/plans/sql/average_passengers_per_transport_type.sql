-- Mean passengers per trip record by the trip's own type.
SELECT transport_type, avg(current_passengers)::DOUBLE AS average_passengers
FROM trip_records WHERE transport_type IS NOT NULL GROUP BY transport_type
