-- Reference result of clean_drivers in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_drivers
