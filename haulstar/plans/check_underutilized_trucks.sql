-- Reference result of check_underutilized_trucks in DuckDB SQL, after the shared table expressions.
SELECT truck_id, status FROM d_truck WHERE is_underutilized_asset = 1 AND (status IS NULL OR status <> 'Ready')
