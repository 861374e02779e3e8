-- Reference result of check_sla_flag in DuckDB SQL, after the shared table expressions.
SELECT trip_id, delay_duration_minutes, is_sla_breached FROM ship
WHERE (delay_duration_minutes > 119 AND is_sla_breached = 0) OR (delay_duration_minutes <= 119 AND is_sla_breached = 1)
