-- Reference result of dim_customer in DuckDB SQL, after the shared table expressions.
SELECT * FROM d_customer
