-- Reference result of fact_fuel_purchase in DuckDB SQL, after the shared table expressions.
SELECT * FROM f_fuel
