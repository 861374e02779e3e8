-- Reference result of check_source_keys in DuckDB SQL, after the shared table expressions.
SELECT 'trips' AS table_name, trip_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM trips GROUP BY trip_id HAVING trip_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'loads' AS table_name, load_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM loads GROUP BY load_id HAVING load_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'delivery_events' AS table_name, event_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM delivery_events GROUP BY event_id HAVING event_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'drivers' AS table_name, driver_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM drivers GROUP BY driver_id HAVING driver_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'trucks' AS table_name, truck_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM trucks GROUP BY truck_id HAVING truck_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'routes' AS table_name, route_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM routes GROUP BY route_id HAVING route_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'facilities' AS table_name, facility_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM facilities GROUP BY facility_id HAVING facility_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fuel_purchases' AS table_name, fuel_purchase_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM fuel_purchases GROUP BY fuel_purchase_id HAVING fuel_purchase_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'maintenance_records' AS table_name, maintenance_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM maintenance_records GROUP BY maintenance_id HAVING maintenance_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'safety_incidents' AS table_name, incident_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM safety_incidents GROUP BY incident_id HAVING incident_id IS NULL OR count(*) > 1
