-- Reference result of check_source_not_null in DuckDB SQL, after the shared table expressions.
SELECT * FROM (
    SELECT 'trips' AS table_name, 'load_id' AS column_name, CAST(count(*) FILTER (WHERE load_id IS NULL) AS BIGINT) AS null_rows FROM c_trips
    UNION ALL SELECT 'trips', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM c_trips
    UNION ALL SELECT 'trips', 'truck_id', count(*) FILTER (WHERE truck_id IS NULL) FROM c_trips
    UNION ALL SELECT 'trips', 'trailer_id', count(*) FILTER (WHERE trailer_id IS NULL) FROM c_trips
    UNION ALL SELECT 'loads', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM loads
    UNION ALL SELECT 'loads', 'route_id', count(*) FILTER (WHERE route_id IS NULL) FROM loads
    UNION ALL SELECT 'maintenance_records', 'truck_id', count(*) FILTER (WHERE truck_id IS NULL) FROM c_maint
    UNION ALL SELECT 'truck_utilization_metrics', 'truck_id', count(*) FILTER (WHERE truck_id IS NULL) FROM truck_utilization_metrics
    UNION ALL SELECT 'truck_utilization_metrics', 'month', count(*) FILTER (WHERE month IS NULL) FROM truck_utilization_metrics
) WHERE null_rows > 0
