-- Reference result of check_positive_gallons in DuckDB SQL, after the shared table expressions.
SELECT fuel_purchase_id, gallons FROM f_fuel WHERE coalesce(gallons, 0) <= 0
