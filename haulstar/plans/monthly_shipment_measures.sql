-- Reference result of monthly_shipment_measures in DuckDB SQL, after the shared table expressions.
SELECT year(load_date) AS year, month(load_date) AS month, sum(revenue) AS total_revenue,
    sum(total_trip_cost) AS total_cost, sum(net_trip_margin) AS total_profit, sum(actual_distance_miles) AS total_miles,
    CASE WHEN sum(total_trip_cost) IS NULL THEN NULL
         ELSE coalesce(sum(total_trip_cost) / nullif(sum(actual_distance_miles), 0), 0) END AS average_cpm,
    CASE WHEN sum(net_trip_margin) IS NULL THEN NULL
         ELSE coalesce(sum(net_trip_margin) / nullif(sum(actual_distance_miles), 0), 0) END AS profit_per_mile,
    CAST(count(*) AS BIGINT) AS total_trips, CAST(sum(is_sla_breached) AS BIGINT) AS late_trips,
    (count(*) - sum(is_sla_breached)) / count(*) AS sla_compliance,
    CAST(count(*) FILTER (WHERE delay_duration_minutes > 0) AS BIGINT) AS delay_incident_count,
    avg(delay_duration_minutes) FILTER (WHERE delay_duration_minutes > 0) AS avg_delay_minutes
FROM ship WHERE load_date IS NOT NULL GROUP BY 1, 2
