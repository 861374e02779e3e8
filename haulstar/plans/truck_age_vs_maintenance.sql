-- Reference result of truck_age_vs_maintenance in DuckDB SQL, after the shared table expressions.
WITH t AS (
    SELECT d.truck_id, d.truck_age_years, m.cost AS maintenance_cost
    FROM d_truck d LEFT JOIN (SELECT truck_id, sum(total_cost) AS cost FROM f_maint GROUP BY truck_id) m ON m.truck_id = d.truck_id
    WHERE d.truck_id <> 'UNKNOWN_TRUCK'),
c AS (SELECT CASE WHEN count(*) >= 2 AND var_pop(maintenance_cost) > 0 AND var_pop(truck_age_years) > 0
                  THEN corr(CAST(truck_age_years AS DOUBLE), maintenance_cost) END AS r
      FROM t WHERE truck_age_years IS NOT NULL AND maintenance_cost IS NOT NULL)
SELECT t.truck_id, t.truck_age_years, t.maintenance_cost, c.r AS age_cost_correlation FROM t, c
