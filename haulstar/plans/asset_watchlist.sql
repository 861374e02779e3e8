-- Reference result of asset_watchlist in DuckDB SQL, after the shared table expressions.
WITH m AS (
    SELECT truck_id, count(*) FILTER (WHERE cost_per_downtime_hour >= 500) AS costly_repairs,
        max(cost_per_downtime_hour) AS max_cost_per_downtime_hour
    FROM f_maint GROUP BY truck_id)
SELECT d.truck_id, d.status, d.is_underutilized_asset, CAST(coalesce(m.costly_repairs, 0) AS BIGINT) AS costly_repairs,
    m.max_cost_per_downtime_hour
FROM d_truck d LEFT JOIN m ON m.truck_id = d.truck_id
WHERE d.truck_id <> 'UNKNOWN_TRUCK' AND (d.is_underutilized_asset = 1 OR coalesce(m.costly_repairs, 0) > 0)
