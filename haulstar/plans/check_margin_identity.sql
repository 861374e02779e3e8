-- Reference result of check_margin_identity in DuckDB SQL, after the shared table expressions.
SELECT load_id, trip_id, net_trip_margin FROM ship WHERE abs(net_trip_margin - (total_billed_revenue - total_trip_cost)) > 0.05
