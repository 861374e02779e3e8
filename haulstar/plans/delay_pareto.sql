-- Reference result of delay_pareto in DuckDB SQL, after the shared table expressions.
WITH c AS (
    SELECT delay_cause, count(*) AS n FROM ship WHERE delay_duration_minutes > 0 GROUP BY delay_cause)
SELECT delay_cause, CAST(row_number() OVER (ORDER BY n DESC, delay_cause) AS INTEGER) AS rank,
    CAST(n AS BIGINT) AS delayed_shipments,
    sum(n) OVER (ORDER BY n DESC, delay_cause ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER () AS cumulative_share
FROM c
