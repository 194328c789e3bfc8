-- Per operator: trips, passengers, mean and highest occupancy with seats, overfull trips.
SELECT operator_name, count(*) AS trips, CAST(sum(current_passengers) AS BIGINT) AS passengers,
       avg(CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity END) AS mean_occupancy,
       max(CASE WHEN capacity > 0 THEN 100.0::DOUBLE * current_passengers / capacity END) AS max_occupancy,
       CAST(sum(CASE WHEN current_passengers > capacity THEN 1 ELSE 0 END) AS BIGINT) AS overfull_trips
FROM trip_records WHERE operator_name IS NOT NULL GROUP BY operator_name
