-- Trip detail JSON with the rounded occupancy, or N/A without seats (compared parsed).
SELECT trip_id, seq, json_object('tripId', trip_id, 'routeId', CAST(route_id AS VARCHAR), 'origin', origin,
       'destination', destination, 'transportType', transport_type, 'operatorName', operator_name, 'capacity', capacity,
       'currentPassengers', current_passengers,
       'occupancyPercentage', CASE WHEN capacity > 0 THEN to_json(round(100.0::DOUBLE * current_passengers / capacity, 2))
                                   ELSE to_json('N/A') END)::VARCHAR AS detail
FROM trip_records
