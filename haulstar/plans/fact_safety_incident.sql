-- Reference result of fact_safety_incident in DuckDB SQL, after the shared table expressions.
SELECT * FROM f_safety
