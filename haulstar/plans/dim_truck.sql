-- Reference result of dim_truck in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_truck
