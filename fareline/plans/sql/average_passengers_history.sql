-- After every typed trip, the running mean passengers of its type.
SELECT transport_type, ts, seq, avg(current_passengers) OVER (PARTITION BY transport_type ORDER BY ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS average_passengers
FROM trip_records WHERE transport_type IS NOT NULL
