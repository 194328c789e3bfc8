-- Capacity summed over every non-delete route record.
SELECT CAST(sum(coalesce(capacity, 0)) AS BIGINT) AS total_capacity
FROM route_records WHERE NOT deleted HAVING count(*) > 0
