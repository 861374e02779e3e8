-- Reference result of damage_by_category in DuckDB SQL, after the shared table expressions.
SELECT incident_category, CAST(count(*) AS BIGINT) AS incidents, sum(vehicle_damage_cost) AS vehicle_damage,
    sum(cargo_damage_cost) AS cargo_damage,
    CASE WHEN sum(vehicle_damage_cost) IS NULL AND sum(cargo_damage_cost) IS NULL THEN NULL
         ELSE coalesce(sum(vehicle_damage_cost), 0) + coalesce(sum(cargo_damage_cost), 0) END AS total_damage
FROM c_incidents GROUP BY incident_category
