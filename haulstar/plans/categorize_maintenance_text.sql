-- Reference result of categorize_maintenance_text in DuckDB SQL, after the shared table expressions.
SELECT service_description, delay_reason FROM maint_category
