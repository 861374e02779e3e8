-- Reference result of profit_after_maintenance in DuckDB SQL, after the shared table expressions.
WITH t AS (
    SELECT DISTINCT ON (trip_id) trip_id, truck_id, CAST(date_trunc('month', load_date) AS DATE) AS month,
        greatest(coalesce(actual_distance_miles, 0), 0) AS miles, total_billed_revenue - total_trip_cost AS net_trip_margin
    FROM ship_base),
r AS (
    SELECT truck_id, CAST(date_trunc('month', maintenance_date) AS DATE) AS month, sum(total_cost) AS cost
    FROM (SELECT DISTINCT ON (maintenance_id) * FROM c_maint) GROUP BY ALL),
s AS (
    SELECT t.*, CASE WHEN t.truck_id <> 'UNKNOWN_TRUCK' AND sum(miles) OVER (PARTITION BY t.truck_id, t.month) > 0
        THEN coalesce(r.cost, 0) * miles / sum(miles) OVER (PARTITION BY t.truck_id, t.month) ELSE 0 END AS maintenance_share
    FROM t LEFT JOIN r ON r.truck_id = t.truck_id AND r.month = t.month)
SELECT trip_id, truck_id, month, net_trip_margin, maintenance_share, net_trip_margin - maintenance_share AS profit_after_maintenance FROM s
