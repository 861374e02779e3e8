-- Reference result of restrict_to_facilities in DuckDB SQL, after the shared table expressions.
SELECT load_id, trip_id, facility_id, net_trip_margin FROM ship
WHERE facility_id IN (SELECT facility_id FROM facilities WHERE state IN ('TX', 'GA'))
