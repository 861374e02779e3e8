-- Reference result of clean_delivery_events in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_events
