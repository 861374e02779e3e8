-- Reference result of stage_trucks in DuckDB SQL, after the shared table expressions.
SELECT * FROM s_trucks
