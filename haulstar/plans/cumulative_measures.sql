-- Reference result of cumulative_measures in DuckDB SQL, after the shared table expressions.
SELECT a.year, a.month, sum(b.total_revenue) AS cumulative_revenue, sum(b.total_profit) AS cumulative_profit,
    CAST(sum(b.total_trips) AS BIGINT) AS cumulative_trips
FROM month_parts a JOIN month_parts b ON b.month_index <= a.month_index
GROUP BY a.year, a.month
