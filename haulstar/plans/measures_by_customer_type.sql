-- Reference result of measures_by_customer_type in DuckDB SQL, after the shared table expressions.
SELECT c.customer_type, s.load_type, sum(s.revenue) AS total_revenue, sum(s.net_trip_margin) AS total_profit,
    CAST(count(*) AS BIGINT) AS total_trips, (count(*) - sum(s.is_sla_breached)) / count(*) AS sla_compliance
FROM ship s LEFT JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.customer_type, s.load_type
