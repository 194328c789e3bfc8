-- Trip records per passenger name.
SELECT passenger_name, count(*) AS trip_count FROM trip_records WHERE passenger_name IS NOT NULL GROUP BY 1
