-- Reference result of trip_details in DuckDB SQL, after the shared table expressions.
SELECT s.load_id, s.trip_id, s.truck_id, f.facility_name, s.scheduled_datetime, s.actual_datetime,
    s.total_trip_cost, s.net_trip_margin, s.delay_duration_minutes
FROM ship s LEFT JOIN facilities f ON f.facility_id = s.facility_id
