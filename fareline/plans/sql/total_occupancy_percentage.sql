-- All passengers over all non-delete capacity records, as a percentage.
WITH s AS (SELECT sum(current_passengers) AS s, count(*) AS n FROM trip_records),
     c AS (SELECT sum(coalesce(capacity, 0)) AS c, count(*) AS n FROM route_records WHERE NOT deleted)
SELECT CASE WHEN c.c > 0 THEN 100.0 * s.s / c.c ELSE 0.0 END::DOUBLE AS occupancy_percentage
FROM s, c WHERE s.n > 0 AND c.n > 0
