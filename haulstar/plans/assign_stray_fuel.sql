-- Reference result of assign_stray_fuel in DuckDB SQL, after the shared table expressions: every fitting pair.
WITH s AS (
    SELECT DISTINCT fuel_purchase_id, nullif(truck_id, 'UNKNOWN_TRUCK') AS truck, nullif(driver_id, 'UNKNOWN_DRIVER') AS driver,
        CAST(purchase_date AS DATE) AS day, total_cost
    FROM c_fuel WHERE NOT EXISTS (SELECT 1 FROM trips WHERE trips.trip_id = c_fuel.trip_id)),
t AS (
    SELECT DISTINCT trip_id, nullif(truck_id, 'UNKNOWN_TRUCK') AS truck, nullif(driver_id, 'UNKNOWN_DRIVER') AS driver,
        CAST(dispatch_date AS DATE) AS day
    FROM c_trips),
m AS (
    SELECT s.fuel_purchase_id, t.trip_id, coalesce(s.truck = t.truck AND s.driver = t.driver, false) AS both_same, t.day
    FROM s JOIN t ON t.day BETWEEN s.day - 2 AND s.day AND (s.truck = t.truck OR s.driver = t.driver)
        AND coalesce(s.truck = t.truck, true) AND coalesce(s.driver = t.driver, true)),
b AS (
    SELECT fuel_purchase_id, trip_id, count(*) OVER (PARTITION BY fuel_purchase_id) AS n FROM m
    QUALIFY row_number() OVER (PARTITION BY fuel_purchase_id ORDER BY both_same DESC, day DESC, trip_id) = 1)
SELECT s.fuel_purchase_id, b.trip_id AS matched_trip_id, coalesce(b.n, 0) AS fitting_trips, s.total_cost
FROM s LEFT JOIN b ON b.fuel_purchase_id = s.fuel_purchase_id
