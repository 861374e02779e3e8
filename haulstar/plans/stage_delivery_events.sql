-- Reference result of stage_delivery_events in DuckDB SQL, after the shared table expressions.
SELECT event_id, load_id, trip_id, event_type, facility_id, scheduled_datetime, actual_datetime,
    detention_minutes, CAST(on_time_flag AS SMALLINT) AS on_time_flag, CAST(is_telematics_drop AS SMALLINT) AS is_telematics_drop
FROM c_events
