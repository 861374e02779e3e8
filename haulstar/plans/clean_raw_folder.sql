-- Reference result of clean_raw_folder in DuckDB SQL, after the shared table expressions.
SELECT * FROM (VALUES
    ('drivers', (SELECT count(*) FROM drivers), (SELECT count(*) FROM drivers), 0),
    ('trips', (SELECT count(*) FROM trips), (SELECT count(*) FROM trips), 0),
    ('fuel_purchases', (SELECT count(*) FROM fuel_purchases), (SELECT count(*) FROM fuel_purchases), 0),
    ('delivery_events', (SELECT count(*) FROM delivery_events), (SELECT count(*) FROM delivery_events), 0),
    ('maintenance_records', (SELECT count(*) FROM maintenance_records), (SELECT count(*) FROM c_maint),
        (SELECT count(*) FROM maintenance_records) - (SELECT count(*) FROM c_maint)),
    ('safety_incidents', (SELECT count(*) FROM safety_incidents), (SELECT count(*) FROM safety_incidents), 0),
    ('customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers), 0),
    ('trucks', (SELECT count(*) FROM trucks), (SELECT count(*) FROM trucks), 0),
    ('loads', (SELECT count(*) FROM loads), (SELECT count(*) FROM loads), 0),
    ('routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM routes), 0),
    ('facilities', (SELECT count(*) FROM facilities), (SELECT count(*) FROM facilities), 0),
    ('truck_utilization_metrics', (SELECT count(*) FROM truck_utilization_metrics), (SELECT count(*) FROM truck_utilization_metrics), 0)
) v(table_name, rows_read, rows_written, rows_quarantined)
