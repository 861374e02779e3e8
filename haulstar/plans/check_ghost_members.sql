-- Reference result of check_ghost_members in DuckDB SQL, after the shared table expressions.
SELECT 'UNKNOWN_DRIVER' AS missing_member WHERE NOT EXISTS (SELECT 1 FROM d_driver WHERE driver_id = 'UNKNOWN_DRIVER')
UNION ALL SELECT 'UNKNOWN_TRUCK' WHERE NOT EXISTS (SELECT 1 FROM d_truck WHERE truck_id = 'UNKNOWN_TRUCK')
