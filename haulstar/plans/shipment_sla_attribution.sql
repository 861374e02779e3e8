-- Reference result of shipment_sla_attribution in DuckDB SQL, after the shared table expressions.
SELECT load_id, trip_id, net_trip_margin, delay_duration_minutes, is_sla_breached, delay_cause,
    fuel_efficiency_divergence, driver_efficiency_score
FROM ship
