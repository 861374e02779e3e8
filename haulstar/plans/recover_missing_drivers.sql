-- Reference result of recover_missing_drivers in DuckDB SQL, after the shared table expressions.
WITH f AS (SELECT DISTINCT fuel_purchase_id, trip_id, nullif(driver_id, 'UNKNOWN_DRIVER') AS driver, nullif(fuel_card_number, '') AS card FROM c_fuel),
h AS (
    SELECT card, driver FROM f WHERE card IS NOT NULL AND driver IS NOT NULL GROUP BY card, driver
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY count(*) DESC, driver) = 1),
p AS (
    SELECT f.trip_id, coalesce(f.driver, h.driver) AS driver, count(*) AS n
    FROM f LEFT JOIN h ON h.card = f.card WHERE coalesce(f.driver, h.driver) IS NOT NULL GROUP BY ALL),
b AS (
    SELECT trip_id, driver, n, sum(n) OVER (PARTITION BY trip_id) - n AS others FROM p
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY n DESC, driver) = 1)
SELECT t.trip_id, b.driver AS recovered_driver_id, coalesce(b.n, 0) AS supporting_receipts, coalesce(b.others, 0) AS opposing_receipts
FROM (SELECT DISTINCT trip_id FROM c_trips WHERE driver_id = 'UNKNOWN_DRIVER') t LEFT JOIN b ON b.trip_id = t.trip_id
