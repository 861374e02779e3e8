-- Reference result of fact_shipment in DuckDB SQL, after the shared table expressions.
SELECT load_id, trip_id, load_date, customer_id, route_id, driver_id, truck_id, trailer_id, facility_id,
    load_type, booking_type, weight_lbs, pieces, actual_distance_miles, actual_duration_hours, detention_minutes,
    fuel_gallons_used, average_mpg, idle_time_hours, revenue, fuel_surcharge, accessorial_charges, is_telematics_drop,
    total_billed_revenue, total_trip_cost, net_trip_margin, runtime_efficiency_ratio, trip_revenue_per_mile, trip_cost_per_mile
FROM ship
