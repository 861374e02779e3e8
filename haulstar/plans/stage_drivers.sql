-- Reference result of stage_drivers in DuckDB SQL, after the shared table expressions.
SELECT * FROM s_drivers
