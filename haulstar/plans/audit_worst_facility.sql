-- Reference result of audit_worst_facility in DuckDB SQL, after the shared table expressions.
WITH worst AS (
    SELECT f.facility_name FROM facilities f JOIN ship s ON s.facility_id = f.facility_id
    GROUP BY f.facility_id, f.facility_name HAVING sum(s.net_trip_margin) IS NOT NULL
    ORDER BY sum(s.net_trip_margin), f.facility_id LIMIT 1)
SELECT s.facility_id, f.facility_name, s.load_id, s.trip_id, s.truck_id, s.scheduled_datetime, s.actual_datetime,
    s.total_trip_cost, s.net_trip_margin, s.delay_duration_minutes
FROM ship s JOIN facilities f ON f.facility_id = s.facility_id WHERE f.facility_name IN (SELECT facility_name FROM worst)
