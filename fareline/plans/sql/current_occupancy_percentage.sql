-- All passengers over the current routes' capacity, as a percentage.
WITH l AS (SELECT route_id, arg_max_null(deleted, (ts, seq)) AS deleted, arg_max_null(capacity, (ts, seq)) AS capacity
           FROM route_records WHERE route_id IS NOT NULL GROUP BY route_id),
     c AS (SELECT sum(coalesce(capacity, 0)) AS c, count(*) AS n FROM l WHERE NOT deleted),
     s AS (SELECT sum(current_passengers) AS s, count(*) AS n FROM trip_records)
SELECT CASE WHEN c.c > 0 THEN 100.0 * s.s / c.c ELSE 0.0 END::DOUBLE AS occupancy_percentage
FROM s, c WHERE s.n > 0 AND c.n > 0
