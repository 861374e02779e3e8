-- Reference result of top_bottom_routes in DuckDB SQL, after the shared table expressions.
WITH t AS (
    SELECT route_id, sum(net_trip_margin) AS total_profit FROM ship WHERE route_id IS NOT NULL GROUP BY route_id
    HAVING sum(net_trip_margin) IS NOT NULL),
r AS (
    SELECT route_id, total_profit,
        row_number() OVER (ORDER BY total_profit DESC, route_id) AS top_rank,
        row_number() OVER (ORDER BY total_profit, route_id) AS bottom_rank
    FROM t)
SELECT 'top' AS side, CAST(top_rank AS INTEGER) AS rank, route_id, total_profit FROM r WHERE top_rank <= 5
UNION ALL
SELECT 'bottom', CAST(bottom_rank AS INTEGER), route_id, total_profit FROM r WHERE bottom_rank <= 5
