-- After every trip with a route id, that id's running passenger total.
SELECT route_id, ts, seq, CAST(sum(current_passengers) OVER (PARTITION BY route_id ORDER BY ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_passengers
FROM trip_records WHERE route_id IS NOT NULL
