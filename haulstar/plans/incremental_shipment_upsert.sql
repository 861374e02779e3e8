-- Reference result of incremental_shipment_upsert in DuckDB SQL, after the shared table expressions.
SELECT load_id, trip_id, total_billed_revenue, total_trip_cost, net_trip_margin FROM ship
