-- Reference definitions, in DuckDB SQL, of the cleaned tables, the shipment rows and the
-- dimensions, written independently of the Spark plans. Each reference query is this list
-- of common table expressions followed by its own final SELECT.
c_drivers AS (
    SELECT driver_id, first_name, last_name,
        nullif(CASE WHEN regexp_full_match(trim(hire_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(hire_date), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS hire_date,
        nullif(CASE WHEN regexp_full_match(trim(termination_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(termination_date), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS termination_date,
        license_number, license_state,
        nullif(CASE WHEN regexp_full_match(trim(date_of_birth), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(date_of_birth), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS date_of_birth,
        home_terminal, employment_status, cdl_class, years_experience,
        (termination_date IS NULL OR termination_date = '') AS is_active_driver
    FROM drivers
),
c_trips AS (
    SELECT trip_id, load_id,
        CASE WHEN driver_id IS NULL OR driver_id = '' THEN 'UNKNOWN_DRIVER' ELSE driver_id END AS driver_id,
        CASE WHEN truck_id IS NULL OR truck_id = '' THEN 'UNKNOWN_TRUCK' ELSE truck_id END AS truck_id,
        CASE WHEN trailer_id IS NULL OR trailer_id = '' THEN 'UNKNOWN_TRAILER' ELSE trailer_id END AS trailer_id,
        nullif(CASE WHEN regexp_full_match(trim(dispatch_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(dispatch_date), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS dispatch_date,
        actual_distance_miles, actual_duration_hours, fuel_gallons_used, average_mpg, idle_time_hours, trip_status
    FROM trips
),
c_fuel AS (
    SELECT fuel_purchase_id, trip_id,
        CASE WHEN truck_id IS NULL OR truck_id = '' THEN 'UNKNOWN_TRUCK' ELSE truck_id END AS truck_id,
        CASE WHEN driver_id IS NULL OR driver_id = '' THEN 'UNKNOWN_DRIVER' ELSE driver_id END AS driver_id,
        nullif(CASE WHEN regexp_full_match(trim(purchase_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(purchase_date), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS purchase_date,
        location_city, location_state, gallons, price_per_gallon, total_cost, fuel_card_number
    FROM fuel_purchases
),
c_events_parsed AS (
    SELECT event_id, load_id, trip_id, event_type, facility_id,
        nullif(CASE WHEN regexp_full_match(trim(scheduled_datetime), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(scheduled_datetime), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS scheduled_datetime,
        nullif(CASE WHEN regexp_full_match(trim(actual_datetime), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(actual_datetime), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS actual_datetime,
        detention_minutes, on_time_flag, location_city, location_state
    FROM delivery_events
),
c_events AS (
    SELECT *, actual_datetime IS NULL AS is_telematics_drop FROM c_events_parsed
),
maint_words AS (
    SELECT service_description,
        list_filter(regexp_extract_all(lower(service_description), '[a-z]+'),
            lambda w: NOT list_contains(['a', 'an', 'the', 'and', 'or', 'of', 'on', 'for', 'to', 'in', 'at', 'with', 'after', 'scheduled'], w)) AS kept
    FROM (SELECT DISTINCT service_description FROM maintenance_records)
),
maint_pick AS (
    SELECT service_description, kept,
        coalesce(list_filter(kept, lambda x: NOT list_contains(['inspection', 'repair', 'replacement', 'maintenance', 'check'], x))[-1],
                 kept[-1]) AS w
    FROM maint_words
),
maint_category AS (
    SELECT service_description,
        CASE WHEN service_description IS NULL THEN 'Uncategorized'
             WHEN w IS NULL THEN 'General Maintenance'
             ELSE upper(w[1]) || w[2:] END AS delay_reason
    FROM maint_pick
),
c_maint_all AS (
    SELECT m.*, c.delay_reason
    FROM maintenance_records m LEFT JOIN maint_category c ON m.service_description IS NOT DISTINCT FROM c.service_description
),
c_maint AS (
    SELECT * FROM c_maint_all WHERE NOT coalesce(total_cost < 0, false)
),
safety_tokens AS (
    SELECT description, regexp_extract_all(lower(description), '[a-z]+|[,;:.–—-]') AS toks
    FROM (SELECT DISTINCT description FROM safety_incidents)
),
safety_trigger AS (
    SELECT description, toks,
        list_filter(generate_series(1, len(toks)), lambda i:
            list_contains(['involving', 'involve', 'involves', 'involved', 'to', 'with'], toks[i])
            AND len(list_filter(toks[i + 1:], lambda x: regexp_full_match(x, '[a-z]+'))) > 0)[1] AS trigger_at
    FROM safety_tokens
),
safety_rest AS (
    SELECT description, toks, trigger_at,
        CASE WHEN trigger_at IS NOT NULL THEN toks[trigger_at + 1:] END AS rest
    FROM safety_trigger
),
safety_phrase AS (
    SELECT description, toks, rest,
        list_filter(generate_series(1, len(rest)), lambda j:
            NOT regexp_full_match(rest[j], '[a-z]+')
            OR list_contains(['near', 'at', 'on', 'in', 'of', 'for', 'from', 'by', 'after', 'during', 'while', 'and', 'but', 'to', 'with'], rest[j]))[1] AS stop_at
    FROM safety_rest
),
safety_word AS (
    SELECT description,
        coalesce(
            CASE WHEN rest IS NOT NULL THEN (CASE WHEN stop_at IS NULL THEN rest ELSE rest[1:stop_at - 1] END)[-1] END,
            list_filter(toks, lambda x: regexp_full_match(x, '[a-z]+') AND x <> 'incident')[-1]) AS w
    FROM safety_phrase
),
safety_category AS (
    SELECT description,
        CASE WHEN description IS NULL THEN 'Uncategorized'
             WHEN w IS NULL THEN 'Uncategorized Incident'
             ELSE upper(w[1]) || w[2:] || '-Related' END AS incident_category
    FROM safety_word
),
c_incidents AS (
    SELECT s.incident_id, s.trip_id,
        CASE WHEN s.truck_id IS NULL OR s.truck_id = '' THEN 'UNKNOWN_TRUCK' ELSE s.truck_id END AS truck_id,
        CASE WHEN s.driver_id IS NULL OR s.driver_id = '' THEN 'UNKNOWN_DRIVER' ELSE s.driver_id END AS driver_id,
        nullif(CASE WHEN regexp_full_match(trim(s.incident_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             THEN try_cast(replace(trim(s.incident_date), 'T', ' ') AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS incident_date,
        s.incident_type, s.location_city, s.location_state, s.at_fault_flag, s.injury_flag,
        s.vehicle_damage_cost, s.cargo_damage_cost, s.claim_amount, s.preventable_flag, s.description,
        c.incident_category
    FROM safety_incidents s LEFT JOIN safety_category c ON s.description IS NOT DISTINCT FROM c.description
),
arrivals AS (
    SELECT trip_id, facility_id, detention_minutes, CAST(is_telematics_drop AS SMALLINT) AS is_telematics_drop,
        scheduled_datetime, actual_datetime
    FROM c_events WHERE event_type = 'Arrival'
),
fuel_by_trip AS (
    SELECT trip_id, sum(total_cost) AS fuel_cost FROM c_fuel GROUP BY trip_id
),
safety_by_trip AS (
    SELECT trip_id, sum(vehicle_damage_cost + cargo_damage_cost - claim_amount) AS safety_cost,
        max(incident_category) AS top_category
    FROM c_incidents GROUP BY trip_id
),
mpg_baseline AS (
    SELECT truck_id, avg(average_mpg) AS baseline_mpg FROM truck_utilization_metrics GROUP BY truck_id
),
ship_base AS (
    SELECT l.load_id, t.trip_id, l.load_date, l.customer_id, l.route_id, t.driver_id, t.truck_id, t.trailer_id,
        a.facility_id, l.load_type, l.booking_type, l.weight_lbs, CAST(l.pieces AS INTEGER) AS pieces,
        t.actual_distance_miles, t.actual_duration_hours, a.detention_minutes, t.fuel_gallons_used, t.average_mpg,
        t.idle_time_hours, l.revenue, l.fuel_surcharge, l.accessorial_charges, a.is_telematics_drop,
        l.revenue + l.fuel_surcharge + l.accessorial_charges AS total_billed_revenue,
        t.actual_distance_miles * r.base_rate_per_mile AS base_cost,
        coalesce(f.fuel_cost, 0) AS fuel_cost_part, coalesce(s.safety_cost, 0) AS safety_cost_part,
        t.actual_distance_miles * r.base_rate_per_mile + coalesce(f.fuel_cost, 0) + coalesce(s.safety_cost, 0) AS total_trip_cost,
        a.scheduled_datetime, a.actual_datetime,
        (epoch_us(a.actual_datetime) - epoch_us(a.scheduled_datetime)) / 60000000.0 AS delay_duration_minutes,
        s.top_category, m.baseline_mpg
    FROM loads l
    JOIN c_trips t ON l.load_id = t.load_id
    LEFT JOIN arrivals a ON a.trip_id = t.trip_id
    LEFT JOIN fuel_by_trip f ON f.trip_id = t.trip_id
    LEFT JOIN safety_by_trip s ON s.trip_id = t.trip_id
    LEFT JOIN routes r ON r.route_id = l.route_id
    LEFT JOIN mpg_baseline m ON m.truck_id = t.truck_id
),
ship AS (
    SELECT *,
        total_billed_revenue - total_trip_cost AS net_trip_margin,
        CASE WHEN actual_distance_miles <> 0 THEN actual_duration_hours / (actual_distance_miles / 50.0) END AS runtime_efficiency_ratio,
        CASE WHEN actual_distance_miles <> 0 THEN total_billed_revenue / actual_distance_miles END AS trip_revenue_per_mile,
        CASE WHEN actual_distance_miles <> 0 THEN total_trip_cost / actual_distance_miles END AS trip_cost_per_mile,
        CASE WHEN delay_duration_minutes > 119 THEN 1 ELSE 0 END AS is_sla_breached,
        CASE WHEN delay_duration_minutes IS NULL THEN NULL
             WHEN delay_duration_minutes <= 119 THEN 'No Delay'
             ELSE coalesce(top_category, 'Unknown / Unreported Delay') END AS delay_cause,
        average_mpg - coalesce(baseline_mpg, average_mpg) AS fuel_efficiency_divergence,
        (total_billed_revenue - total_trip_cost) * (1 - CASE WHEN delay_duration_minutes > 119 THEN 1 ELSE 0 END) AS driver_efficiency_score
    FROM ship_base
),
as_of AS (
    SELECT max(CAST(dispatch_date AS DATE)) AS as_of FROM c_trips
),
s_drivers AS (
    SELECT driver_id, first_name, last_name, CAST(hire_date AS DATE) AS hire_date,
        CAST(termination_date AS DATE) AS termination_date, license_number, license_state,
        CAST(date_of_birth AS DATE) AS date_of_birth, home_terminal, employment_status, cdl_class,
        CAST(years_experience AS INTEGER) AS years_experience, CAST(is_active_driver AS SMALLINT) AS is_active_driver
    FROM c_drivers
    UNION ALL
    SELECT 'UNKNOWN_DRIVER', 'Unknown', 'Unknown', DATE '1970-01-01', NULL, 'UNKNOWN', 'UNK', DATE '1970-01-01',
        'UNKNOWN', 'Unknown', 'Unknown', 0, 0
),
at_fault AS (
    SELECT driver_id, count(*) AS n FROM c_incidents WHERE at_fault_flag GROUP BY driver_id
),
d_driver AS (
    SELECT row_number() OVER (ORDER BY d.driver_id) AS driver_sk, d.*,
        CAST(date_diff('day', d.hire_date, coalesce(d.termination_date, (SELECT as_of FROM as_of))) AS INTEGER) AS driver_tenure_days,
        CAST(round(CAST(coalesce(f.n, 0) * 365 AS DECIMAL(20, 0))
             / nullif(CAST(date_diff('day', d.hire_date, coalesce(d.termination_date, (SELECT as_of FROM as_of))) AS DECIMAL(20, 0)), 0), 4) AS DOUBLE)
             AS driver_safety_risk_index
    FROM s_drivers d LEFT JOIN at_fault f ON f.driver_id = d.driver_id
),
s_trucks AS (
    SELECT truck_id, CAST(unit_number AS VARCHAR) AS unit_number, make, CAST(model_year AS INTEGER) AS model_year, vin,
        acquisition_date, acquisition_mileage, fuel_type, tank_capacity_gallons, status, home_terminal
    FROM trucks
    UNION ALL
    SELECT 'UNKNOWN_TRUCK', 'UNKNOWN', 'Unknown', 1970, 'UNKNOWN', DATE '1970-01-01', 0.0, 'Unknown', 0.0, 'Unknown', 'UNKNOWN'
),
truck_miles AS (
    SELECT truck_id, sum(actual_distance_miles) AS miles FROM c_trips GROUP BY truck_id
),
d_truck AS (
    SELECT row_number() OVER (ORDER BY t.truck_id) AS truck_sk, t.*,
        CAST(year((SELECT as_of FROM as_of)) - t.model_year AS INTEGER) AS truck_age_years,
        CASE WHEN t.status = 'Ready'
              AND date_diff('day', t.acquisition_date, (SELECT as_of FROM as_of)) > 30
              AND coalesce(m.miles, 0) < 2000 THEN 1 ELSE 0 END AS is_underutilized_asset
    FROM s_trucks t LEFT JOIN truck_miles m ON m.truck_id = t.truck_id
),
billed_loads AS (
    SELECT customer_id, revenue + fuel_surcharge + accessorial_charges AS billed FROM loads
),
customer_billed AS (
    SELECT customer_id, sum(billed) AS billed_revenue FROM billed_loads GROUP BY customer_id
),
customer_share AS (
    SELECT c.*, b.billed_revenue,
        b.billed_revenue / (SELECT sum(billed) FROM billed_loads) AS revenue_share,
        CASE WHEN b.billed_revenue / (SELECT sum(billed) FROM billed_loads) > 0.15 THEN 'High Risk (>15%)' ELSE 'Normal' END
            AS concentration_risk_tier
    FROM customers c LEFT JOIN customer_billed b ON b.customer_id = c.customer_id
),
d_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, customer_name, customer_type,
        CAST(credit_terms_days AS INTEGER) AS credit_terms_days, primary_freight_type, account_status,
        contract_start_date, annual_revenue_potential, concentration_risk_tier
    FROM customer_share
),
d_route AS (
    SELECT row_number() OVER (ORDER BY route_id) AS route_sk, route_id, origin_city, origin_state, destination_city,
        destination_state, typical_distance_miles, base_rate_per_mile, fuel_surcharge_rate,
        CAST(typical_transit_days AS INTEGER) AS typical_transit_days,
        origin_city || ', ' || origin_state || ' -> ' || destination_city || ', ' || destination_state AS route_name
    FROM routes
),
d_facility AS (
    SELECT row_number() OVER (ORDER BY facility_id) AS facility_sk, facility_id, facility_name, facility_type, city, state,
        latitude, longitude, CAST(dock_doors AS INTEGER) AS dock_doors, operating_hours
    FROM facilities
),
incident_pairs AS (
    SELECT incident_category, incident_type,
        max(CAST(at_fault_flag AS INTEGER)) AS at_fault_flag, max(CAST(injury_flag AS INTEGER)) AS injury_flag,
        max(CAST(preventable_flag AS INTEGER)) AS is_preventable
    FROM c_incidents WHERE incident_category IS NOT NULL GROUP BY incident_category, incident_type
    UNION ALL SELECT 'No Delay', 'None', 0, 0, 0
    UNION ALL SELECT 'Unknown / Unreported Delay', 'Unknown', 0, 0, 0
),
d_incident_category AS (
    SELECT row_number() OVER (ORDER BY incident_category, incident_type NULLS LAST) AS incident_category_sk, *
    FROM incident_pairs
),
d_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
        dayname(d) AS day_of_week, monthname(d) AS month_name, month(d) AS month_number, quarter(d) AS quarter,
        year(d) AS year, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
),
f_fuel AS (
    SELECT f.fuel_purchase_id, f.trip_id, f.truck_id, f.driver_id, CAST(f.purchase_date AS DATE) AS purchase_day,
        p.facility_id, f.fuel_card_number, f.location_city, f.location_state, f.gallons, f.price_per_gallon, f.total_cost
    FROM c_fuel f
    LEFT JOIN (SELECT city, state, min(facility_id) AS facility_id FROM facilities GROUP BY city, state) p
        ON p.city = f.location_city AND p.state = f.location_state
),
f_maint AS (
    SELECT maintenance_id, truck_id, maintenance_date, maintenance_type, service_description, facility_location,
        odometer_reading, labor_hours, labor_cost, parts_cost, total_cost, downtime_hours,
        CASE WHEN downtime_hours <> 0 THEN total_cost / downtime_hours END AS cost_per_downtime_hour
    FROM c_maint
),
f_safety AS (
    SELECT i.incident_id, i.trip_id, i.truck_id, i.driver_id, CAST(i.incident_date AS DATE) AS incident_day,
        d.incident_category_sk, i.location_city, i.location_state, i.description,
        CAST(i.preventable_flag AS INTEGER) AS preventable_flag, i.vehicle_damage_cost, i.cargo_damage_cost, i.claim_amount
    FROM c_incidents i
    LEFT JOIN d_incident_category d
        ON d.incident_category = i.incident_category AND coalesce(d.incident_type, 'None') = coalesce(i.incident_type, 'None')
),
f_truck_month AS (
    SELECT CASE WHEN u.month BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' THEN CAST(strftime(u.month, '%Y%m%d') AS INTEGER) END AS month_sk,
        d.truck_sk, CAST(u.trips_completed AS INTEGER) AS trips_completed, u.total_miles, u.total_revenue, u.average_mpg,
        CAST(u.maintenance_events AS INTEGER) AS maintenance_events, u.maintenance_cost, u.downtime_hours, u.utilization_rate
    FROM truck_utilization_metrics u LEFT JOIN d_truck d ON d.truck_id = u.truck_id
),
months AS (
    SELECT year(m) AS year, month(m) AS month, year(m) * 12 + month(m) - 1 AS month_index
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)
),
month_parts AS (
    SELECT m.year, m.month, m.month_index, p.total_revenue, p.total_profit,
        coalesce(p.total_trips, 0) AS total_trips, coalesce(p.late_trips, 0) AS late_trips,
        CASE WHEN coalesce(p.total_trips, 0) > 0 THEN (p.total_trips - p.late_trips) / p.total_trips END AS sla_compliance
    FROM months m LEFT JOIN (
        SELECT year(load_date) AS year, month(load_date) AS month, sum(revenue) AS total_revenue,
            sum(net_trip_margin) AS total_profit, CAST(count(*) AS BIGINT) AS total_trips,
            CAST(sum(is_sla_breached) AS BIGINT) AS late_trips
        FROM ship WHERE load_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
        GROUP BY 1, 2) p ON p.year = m.year AND p.month = m.month
)
