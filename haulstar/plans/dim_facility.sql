-- Reference result of dim_facility in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_facility
