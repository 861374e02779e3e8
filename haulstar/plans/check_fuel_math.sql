-- Reference result of check_fuel_math in DuckDB SQL, after the shared table expressions.
SELECT fuel_purchase_id, gallons, price_per_gallon, total_cost FROM f_fuel WHERE abs(total_cost - gallons * price_per_gallon) > 0.05
