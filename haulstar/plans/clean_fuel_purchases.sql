-- Reference result of clean_fuel_purchases in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_fuel
