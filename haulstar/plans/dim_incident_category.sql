-- Reference result of dim_incident_category in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_incident_category
