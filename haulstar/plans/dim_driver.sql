-- Reference result of dim_driver in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_driver
