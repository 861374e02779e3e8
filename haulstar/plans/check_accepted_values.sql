-- Reference result of check_accepted_values in DuckDB SQL, after the shared table expressions.
SELECT * FROM (
    SELECT 'dim_truck.is_underutilized_asset' AS column_name, CAST(is_underutilized_asset AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
        FROM d_truck WHERE is_underutilized_asset NOT IN (0, 1) GROUP BY 2
    UNION ALL SELECT 'dim_customer.concentration_risk_tier', concentration_risk_tier, count(*) FROM d_customer
        WHERE concentration_risk_tier NOT IN ('High Risk (>15%)', 'Normal') GROUP BY 2
    UNION ALL SELECT 'dim_incident_category.at_fault_flag', CAST(at_fault_flag AS VARCHAR), count(*) FROM d_incident_category WHERE at_fault_flag NOT IN (0, 1) GROUP BY 2
    UNION ALL SELECT 'dim_incident_category.injury_flag', CAST(injury_flag AS VARCHAR), count(*) FROM d_incident_category WHERE injury_flag NOT IN (0, 1) GROUP BY 2
    UNION ALL SELECT 'dim_incident_category.is_preventable', CAST(is_preventable AS VARCHAR), count(*) FROM d_incident_category WHERE is_preventable NOT IN (0, 1) GROUP BY 2
    UNION ALL SELECT 'dim_date.is_weekend', CAST(is_weekend AS VARCHAR), count(*) FROM d_date WHERE is_weekend NOT IN (0, 1) GROUP BY 2
    UNION ALL SELECT 'shipment_sla_attribution.is_sla_breached', CAST(is_sla_breached AS VARCHAR), count(*) FROM ship WHERE is_sla_breached NOT IN (0, 1) GROUP BY 2
)
