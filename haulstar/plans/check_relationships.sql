-- Reference result of check_relationships in DuckDB SQL, after the shared table expressions.
SELECT 'fact_shipment.driver_id' AS relationship, CAST(driver_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM d_driver WHERE driver_id IS NOT NULL) GROUP BY driver_id
UNION ALL
SELECT 'fact_shipment.truck_id' AS relationship, CAST(truck_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM d_truck WHERE truck_id IS NOT NULL) GROUP BY truck_id
UNION ALL
SELECT 'fact_shipment.customer_id' AS relationship, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM d_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'fact_shipment.route_id' AS relationship, CAST(route_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM d_route WHERE route_id IS NOT NULL) GROUP BY route_id
UNION ALL
SELECT 'fact_shipment.load_date' AS relationship, CAST(load_date AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE load_date IS NOT NULL AND load_date NOT IN (SELECT full_date FROM d_date WHERE full_date IS NOT NULL) GROUP BY load_date
UNION ALL
SELECT 'fact_shipment.delay_cause' AS relationship, CAST(delay_cause AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM ship WHERE delay_cause IS NOT NULL AND delay_cause NOT IN (SELECT incident_category FROM d_incident_category WHERE incident_category IS NOT NULL) GROUP BY delay_cause
UNION ALL
SELECT 'fact_fuel_purchase.purchase_day' AS relationship, CAST(purchase_day AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_fuel WHERE purchase_day IS NOT NULL AND purchase_day NOT IN (SELECT full_date FROM d_date WHERE full_date IS NOT NULL) GROUP BY purchase_day
UNION ALL
SELECT 'fact_fuel_purchase.truck_id' AS relationship, CAST(truck_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_fuel WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM d_truck WHERE truck_id IS NOT NULL) GROUP BY truck_id
UNION ALL
SELECT 'fact_fuel_purchase.driver_id' AS relationship, CAST(driver_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_fuel WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM d_driver WHERE driver_id IS NOT NULL) GROUP BY driver_id
UNION ALL
SELECT 'fact_fuel_purchase.facility_id' AS relationship, CAST(facility_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_fuel WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM d_facility WHERE facility_id IS NOT NULL) GROUP BY facility_id
UNION ALL
SELECT 'fact_maintenance_event.truck_id' AS relationship, CAST(truck_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_maint WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM d_truck WHERE truck_id IS NOT NULL) GROUP BY truck_id
UNION ALL
SELECT 'fact_safety_incident.truck_id' AS relationship, CAST(truck_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_safety WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM d_truck WHERE truck_id IS NOT NULL) GROUP BY truck_id
UNION ALL
SELECT 'fact_safety_incident.driver_id' AS relationship, CAST(driver_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_safety WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM d_driver WHERE driver_id IS NOT NULL) GROUP BY driver_id
UNION ALL
SELECT 'fact_truck_monthly_snapshot.truck_sk' AS relationship, CAST(truck_sk AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS orphan_rows FROM f_truck_month WHERE truck_sk IS NOT NULL AND truck_sk NOT IN (SELECT truck_sk FROM d_truck WHERE truck_sk IS NOT NULL) GROUP BY truck_sk
UNION ALL
SELECT 'fact_shipment.trailer_id', trailer_id, count(*) FROM ship WHERE trailer_id <> 'UNKNOWN_TRAILER' AND trailer_id NOT IN (SELECT trailer_id FROM trailers) GROUP BY trailer_id
UNION ALL
SELECT 'fact_safety_incident.incident_day', CAST(incident_day AS VARCHAR), count(*) FROM f_safety WHERE incident_day NOT IN (SELECT full_date FROM d_date) GROUP BY incident_day
