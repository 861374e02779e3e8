-- Reference result of cost_decomposition in DuckDB SQL, after the shared table expressions.
WITH p AS (
    SELECT year(load_date) AS year, truck_id, base_cost, fuel_cost_part AS fuel, safety_cost_part AS safety, total_trip_cost AS total
    FROM ship),
g AS (
    SELECT year, truck_id, grouping(year, truck_id) AS lvl, sum(base_cost) AS base_cost, sum(fuel) AS fuel_cost,
        sum(safety) AS safety_cost, sum(total) AS total_cost
    FROM p GROUP BY ROLLUP (year, truck_id)),
dt AS (SELECT truck_id, year(maintenance_date) AS year, sum(downtime_hours) AS downtime FROM f_maint GROUP BY 1, 2)
SELECT CASE g.lvl WHEN 0 THEN 'truck' WHEN 1 THEN 'year' ELSE 'all' END AS level, g.year, g.truck_id,
    g.base_cost, g.fuel_cost, g.safety_cost, g.total_cost,
    CASE WHEN g.lvl = 0 THEN dt.downtime END AS downtime_hours
FROM g LEFT JOIN dt ON dt.truck_id = g.truck_id AND dt.year = g.year
