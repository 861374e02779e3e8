-- Reference result of unallocated_delay_share in DuckDB SQL, after the shared table expressions.
WITH d AS (
    SELECT CASE WHEN driver_id = 'UNKNOWN_DRIVER' OR truck_id = 'UNKNOWN_TRUCK' THEN 'unallocated' ELSE 'allocated' END AS allocation
    FROM ship WHERE delay_duration_minutes > 0),
a AS (SELECT * FROM (VALUES ('unallocated'), ('allocated')) v(allocation))
SELECT a.allocation, CAST(count(d.allocation) AS BIGINT) AS delayed_shipments,
    coalesce(count(d.allocation) / nullif((SELECT count(*) FROM d), 0), 0.0) AS share
FROM a LEFT JOIN d ON d.allocation = a.allocation GROUP BY a.allocation
