-- Reference result of truck_empty_miles in DuckDB SQL, after the shared table expressions.
WITH t AS (SELECT DISTINCT * FROM c_trips WHERE truck_id <> 'UNKNOWN_TRUCK'),
p AS (
    SELECT trip_id, actual_datetime AS pickup, facility_id AS start_at FROM c_events
    WHERE event_type = 'Pickup' AND actual_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY actual_datetime, event_id) = 1),
d AS (
    SELECT trip_id, facility_id AS end_at FROM c_events
    WHERE event_type = 'Delivery' AND actual_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY actual_datetime DESC, event_id) = 1),
n AS (
    SELECT t.truck_id, t.trip_id, t.actual_distance_miles, p.pickup, p.start_at, d.end_at,
        row_number() OVER (PARTITION BY t.truck_id ORDER BY p.pickup, t.trip_id) AS place
    FROM t JOIN p ON p.trip_id = t.trip_id JOIN d ON d.trip_id = t.trip_id),
m AS (
    SELECT n.truck_id, CAST(date_trunc('month', n.pickup) AS DATE) AS month, n.actual_distance_miles, b.trip_id IS NOT NULL AS moved,
        CASE WHEN f.facility_id = g.facility_id THEN 0.0 WHEN f.facility_id IS NOT NULL AND g.facility_id IS NOT NULL THEN 3958.8 * acos(least(1.0, greatest(-1.0, sin(radians(f.latitude)) * sin(radians(g.latitude))
            + cos(radians(f.latitude)) * cos(radians(g.latitude)) * cos(radians(g.longitude - f.longitude))))) END AS arc
    FROM n LEFT JOIN n b ON b.truck_id = n.truck_id AND b.place = n.place - 1
    LEFT JOIN facilities f ON f.facility_id = b.end_at LEFT JOIN facilities g ON g.facility_id = n.start_at),
s AS (
    SELECT truck_id, month, count(*) AS trips, coalesce(sum(actual_distance_miles), 0.0) AS loaded_miles,
        coalesce(sum(arc), 0.0) AS empty_miles,
        count(*) FILTER (moved AND arc IS NULL) AS unknown_moves
    FROM m GROUP BY truck_id, month)
SELECT *, CASE WHEN loaded_miles + empty_miles <> 0 THEN empty_miles / (loaded_miles + empty_miles) END AS empty_share FROM s
