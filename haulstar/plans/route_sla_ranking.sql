-- Reference result of route_sla_ranking in DuckDB SQL, after the shared table expressions.
WITH p AS (
    SELECT route_id, count(*) AS total_trips, sum(is_sla_breached) AS late_trips FROM ship WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT p.route_id, r.route_name, CAST(p.total_trips AS BIGINT) AS total_trips, CAST(p.late_trips AS BIGINT) AS late_trips,
    (p.total_trips - p.late_trips) / p.total_trips AS sla_compliance,
    CAST(row_number() OVER (ORDER BY (p.total_trips - p.late_trips) / p.total_trips, p.route_id) AS INTEGER) AS rank
FROM p LEFT JOIN d_route r ON r.route_id = p.route_id
