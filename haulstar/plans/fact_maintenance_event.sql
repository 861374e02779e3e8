-- Reference result of fact_maintenance_event in DuckDB SQL, after the shared table expressions.
SELECT * FROM f_maint
