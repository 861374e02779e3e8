-- Reference result of reconcile_driver_months in DuckDB SQL, after the shared table expressions.
WITH t AS (SELECT DISTINCT * FROM c_trips WHERE trip_status = 'Completed' AND driver_id <> 'UNKNOWN_DRIVER'),
a AS (
    SELECT driver_id, CAST(date_trunc('month', load_date) AS DATE) AS month, count(*) AS actual_trips,
        coalesce(sum(actual_distance_miles), 0.0) AS actual_miles, coalesce(sum(revenue), 0.0) AS actual_revenue
    FROM t JOIN (SELECT DISTINCT * FROM loads) l ON l.load_id = t.load_id GROUP BY ALL),
s AS (SELECT DISTINCT driver_id, month, trips_completed, total_miles, total_revenue FROM driver_monthly_metrics)
SELECT driver_id, month, trips_completed AS supplied_trips, actual_trips, total_miles AS supplied_miles, actual_miles,
    total_revenue AS supplied_revenue, actual_revenue,
    CASE WHEN trips_completed IS NULL THEN 'missing' WHEN actual_trips IS NULL THEN 'unsupported'
         WHEN trips_completed <> actual_trips OR abs(total_miles - actual_miles) > 0.05
              OR abs(total_revenue - actual_revenue) > 0.05 THEN 'differs'
         ELSE 'agrees' END AS status
FROM s FULL JOIN a USING (driver_id, month)
