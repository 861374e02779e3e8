-- Reference result of stream_clean_delivery_events in DuckDB SQL, after the shared table expressions.
SELECT event_id, trip_id, event_type, facility_id, scheduled_datetime, actual_datetime, is_telematics_drop FROM c_events
