-- Reference result of check_truck_month_grain in DuckDB SQL, after the shared table expressions.
SELECT month_sk, truck_sk, CAST(count(*) AS BIGINT) AS duplicate_count FROM f_truck_month
GROUP BY month_sk, truck_sk HAVING count(*) > 1
