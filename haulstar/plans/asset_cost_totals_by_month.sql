-- Reference result of asset_cost_totals_by_month in DuckDB SQL, after the shared table expressions.
WITH r AS (
    SELECT year(maintenance_date) AS year, month(maintenance_date) AS month, sum(total_cost) AS maintenance_cost,
        sum(downtime_hours) AS downtime_hours
    FROM f_maint WHERE maintenance_date IS NOT NULL GROUP BY 1, 2),
i AS (
    SELECT year(incident_date) AS year, month(incident_date) AS month, sum(vehicle_damage_cost) AS v,
        sum(cargo_damage_cost) AS c, count(*) AS incidents
    FROM c_incidents WHERE incident_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.year, i.year) AS year, coalesce(r.month, i.month) AS month, r.maintenance_cost, r.downtime_hours,
    CASE WHEN i.v IS NULL AND i.c IS NULL THEN NULL ELSE coalesce(i.v, 0) + coalesce(i.c, 0) END AS incident_damage_cost,
    CAST(coalesce(i.incidents, 0) AS BIGINT) AS incidents
FROM r FULL OUTER JOIN i ON r.year = i.year AND r.month = i.month
