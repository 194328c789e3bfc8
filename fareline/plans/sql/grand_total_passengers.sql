-- One grand total of passengers over every trip record.
SELECT CAST(sum(current_passengers) AS BIGINT) AS total_passengers FROM trip_records HAVING count(*) > 0
