-- Reference result of clean_trips in DuckDB SQL, after the shared table expressions.
SELECT * FROM c_trips
