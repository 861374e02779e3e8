-- Reference result of safety_yoy in DuckDB SQL, after the shared table expressions.
WITH y AS (SELECT * FROM (VALUES (2022), (2023), (2024)) v(year)),
i AS (SELECT year(incident_date) AS year, count(*) AS incidents, sum(vehicle_damage_cost) AS v, sum(cargo_damage_cost) AS c
      FROM c_incidents GROUP BY 1),
s AS (SELECT year(load_date) AS year, (count(*) - sum(is_sla_breached)) / count(*) AS sla FROM ship GROUP BY 1),
j AS (SELECT y.year, coalesce(i.incidents, 0) AS incidents,
          CASE WHEN i.v IS NULL AND i.c IS NULL THEN NULL ELSE coalesce(i.v, 0) + coalesce(i.c, 0) END AS damage, s.sla
      FROM y LEFT JOIN i ON i.year = y.year LEFT JOIN s ON s.year = y.year)
SELECT a.year, CAST(a.incidents AS BIGINT) AS incidents, a.damage, a.sla AS sla_compliance,
    CASE WHEN a.sla IS NULL AND b.sla IS NULL THEN NULL ELSE coalesce(a.sla, 0) - coalesce(b.sla, 0) END AS sla_yoy_variance
FROM j a LEFT JOIN j b ON b.year = a.year - 1
