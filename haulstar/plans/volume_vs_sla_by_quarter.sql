-- Reference result of volume_vs_sla_by_quarter in DuckDB SQL, after the shared table expressions.
SELECT year(load_date) AS year, quarter(load_date) AS quarter, CAST(count(*) AS BIGINT) AS total_trips,
    CAST(sum(is_sla_breached) AS BIGINT) AS late_trips, (count(*) - sum(is_sla_breached)) / count(*) AS sla_compliance
FROM ship WHERE load_date IS NOT NULL GROUP BY 1, 2
