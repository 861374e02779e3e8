-- Reference result of dim_route in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_route
