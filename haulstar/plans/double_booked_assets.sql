-- Reference result of double_booked_assets in DuckDB SQL, after the shared table expressions: every pair of trips.
WITH r AS (
    SELECT trip_id, min(actual_datetime) FILTER (event_type = 'Pickup') AS s, max(actual_datetime) FILTER (event_type = 'Delivery') AS e
    FROM c_events GROUP BY trip_id HAVING s < e),
t AS (SELECT DISTINCT trip_id, truck_id, driver_id FROM c_trips),
a AS (
    SELECT 'truck' AS asset_type, truck_id AS asset_id, trip_id, s, e FROM t JOIN r USING (trip_id) WHERE truck_id <> 'UNKNOWN_TRUCK'
    UNION ALL
    SELECT 'driver', driver_id, trip_id, s, e FROM t JOIN r USING (trip_id) WHERE driver_id <> 'UNKNOWN_DRIVER'),
c AS (
    SELECT a.*, greatest(a.s, b.s) AS cs, least(a.e, b.e) AS ce
    FROM a JOIN a b ON a.asset_type = b.asset_type AND a.asset_id = b.asset_id AND a.trip_id <> b.trip_id AND a.s < b.e AND b.s < a.e),
u AS (
    SELECT *, max(ce) OVER (PARTITION BY asset_type, asset_id, trip_id ORDER BY cs, ce
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM c)
SELECT asset_type, asset_id, trip_id, s AS trip_start, e AS trip_end, count(*) AS clashing_trips,
    sum(greatest(0, date_diff('microsecond', greatest(cs, coalesce(reached, cs)), ce))) / 60000000.0 AS clash_minutes
FROM u GROUP BY ALL
