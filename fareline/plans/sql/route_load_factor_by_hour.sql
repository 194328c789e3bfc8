-- Per route and clock hour of matched trips: trips, passengers, seats offered by the version in force, load factor.
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trip_records WHERE route_id IS NOT NULL),
m AS (SELECT t.rid, any_value(t.route_id) AS route_id, any_value(t.ts) AS ts, any_value(t.current_passengers) AS p,
             count(r.seq) AS n, arg_max_null(r.deleted, (r.ts, r.seq)) AS deleted, arg_max_null(r.capacity, (r.ts, r.seq)) AS cap
      FROM t LEFT JOIN route_records r ON r.route_id = t.route_id AND r.ts <= t.ts GROUP BY t.rid),
g AS (SELECT route_id, time_bucket(INTERVAL 1 hour, ts) AS window_start, count(*) AS trips,
             CAST(sum(p) AS BIGINT) AS passengers, CAST(sum(coalesce(cap, 0)) AS BIGINT) AS seats_offered
      FROM m WHERE n > 0 AND NOT deleted GROUP BY 1, 2)
SELECT *, CASE WHEN seats_offered > 0 THEN passengers / seats_offered END::DOUBLE AS load_factor FROM g
