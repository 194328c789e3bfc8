-- Trips, passengers and seats by day, type and operator, with all subtotals.
WITH t AS (SELECT DISTINCT seq, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, transport_type, operator_name, passenger_name,
                  current_passengers, capacity FROM trip_records)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(transport_type) = 0 THEN 'transport_type' END,
                 CASE WHEN grouping(operator_name) = 0 THEN 'operator_name' END) AS grouped_by,
       day, transport_type, operator_name, count(*) AS trip_count, sum(current_passengers)::BIGINT AS passengers,
       sum(capacity)::BIGINT AS seats,
       CASE WHEN sum(capacity) > 0 THEN 100.0::DOUBLE * sum(current_passengers) / sum(capacity) ELSE 0.0 END AS occupancy_percentage,
       count(DISTINCT passenger_name) AS distinct_passengers
FROM t GROUP BY CUBE (day, transport_type, operator_name) HAVING count(*) > 0
