-- Reference result of facility_performance in DuckDB SQL, after the shared table expressions.
SELECT f.facility_id, f.facility_name, f.latitude, f.longitude,
    CAST(count(s.facility_id) AS BIGINT) AS shipments, sum(s.net_trip_margin) AS total_profit
FROM facilities f LEFT JOIN ship s ON s.facility_id = f.facility_id
GROUP BY f.facility_id, f.facility_name, f.latitude, f.longitude
