-- Reference result of clean_safety_incidents in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_incidents
