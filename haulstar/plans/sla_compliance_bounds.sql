-- Reference result of sla_compliance_bounds in DuckDB SQL, after the shared table expressions.
WITH a AS (
    SELECT DISTINCT event_id, trip_id, scheduled_datetime, scheduled_datetime + INTERVAL 119 MINUTE AS latest, actual_datetime
    FROM c_events WHERE event_type = 'Arrival' AND scheduled_datetime IS NOT NULL),
e AS (
    SELECT trip_id, min(actual_datetime) FILTER (event_type = 'Pickup') AS p, max(actual_datetime) FILTER (event_type = 'Delivery') AS d
    FROM c_events GROUP BY trip_id),
j AS (
    SELECT CAST(date_trunc('month', a.scheduled_datetime) AS DATE) AS month, a.actual_datetime IS NULL AS dropped,
        CASE WHEN a.actual_datetime > a.latest THEN 'late' WHEN a.actual_datetime IS NOT NULL THEN 'on time'
             WHEN e.p > a.latest AND e.d <= a.latest THEN 'open' WHEN e.p > a.latest THEN 'late'
             WHEN e.d <= a.latest THEN 'on time' ELSE 'open' END AS state
    FROM a LEFT JOIN e ON e.trip_id = a.trip_id),
c AS (
    SELECT month, count(*) AS arrivals, count(*) FILTER (dropped) AS telematics_drops,
        count(*) FILTER (state = 'late') AS late_arrivals, count(*) FILTER (state = 'open') AS open_arrivals
    FROM j GROUP BY month)
SELECT *, (arrivals - late_arrivals - open_arrivals) / arrivals AS lowest_compliance, (arrivals - late_arrivals) / arrivals AS highest_compliance FROM c
