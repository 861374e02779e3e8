-- Reference result of executive_kpis in DuckDB SQL, after the shared table expressions.
SELECT sum(revenue) AS total_revenue,
    CASE WHEN sum(total_trip_cost) IS NULL THEN NULL
         ELSE coalesce(sum(total_trip_cost) / nullif(sum(actual_distance_miles), 0), 0) END AS average_cpm,
    sum(net_trip_margin) AS total_profit,
    (count(*) - sum(is_sla_breached)) / nullif(count(*), 0) AS sla_compliance,
    CASE WHEN (count(*) - sum(is_sla_breached)) / nullif(count(*), 0) >= 0.95 THEN '#28A745' ELSE '#DC3545' END AS sla_status_color
FROM ship
