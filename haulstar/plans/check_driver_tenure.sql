-- Reference result of check_driver_tenure in DuckDB SQL, after the shared table expressions.
SELECT driver_id, driver_tenure_days FROM d_driver WHERE driver_tenure_days < 0
