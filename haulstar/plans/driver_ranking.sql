-- Reference result of driver_ranking in DuckDB SQL, after the shared table expressions.
WITH p AS (
    SELECT driver_id, count(*) AS trips, (count(*) - sum(is_sla_breached)) / count(*) AS sla_compliance
    FROM ship WHERE driver_id <> 'UNKNOWN_DRIVER' GROUP BY driver_id),
r AS (SELECT driver_id, min(driver_safety_risk_index) AS risk FROM d_driver WHERE driver_id <> 'UNKNOWN_DRIVER' GROUP BY driver_id)
SELECT p.driver_id, CAST(p.trips AS BIGINT) AS trips, p.sla_compliance, r.risk AS driver_safety_risk_index,
    CAST(rank() OVER (ORDER BY p.sla_compliance DESC, r.risk ASC NULLS LAST) AS INTEGER) AS rank
FROM p LEFT JOIN r ON r.driver_id = p.driver_id
