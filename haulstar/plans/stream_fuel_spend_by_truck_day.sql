-- Reference result of stream_fuel_spend_by_truck_day in DuckDB SQL, after the shared table expressions.
SELECT truck_id, CAST(purchase_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS purchases,
    sum(gallons) AS gallons, sum(total_cost) AS spend
FROM c_fuel WHERE purchase_date IS NOT NULL GROUP BY 1, 2
