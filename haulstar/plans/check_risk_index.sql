-- Reference result of check_risk_index in DuckDB SQL, after the shared table expressions.
SELECT driver_id, driver_safety_risk_index FROM d_driver WHERE driver_safety_risk_index < 0
