-- Reference result of fact_truck_monthly_snapshot in DuckDB SQL, after the shared table expressions.
SELECT * FROM f_truck_month
