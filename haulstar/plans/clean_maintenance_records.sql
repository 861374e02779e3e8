-- Reference result of clean_maintenance_records in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_maint
