-- Reference result of stream_facility_daily_sla in DuckDB SQL, after the shared table expressions.
SELECT facility_id, CAST(scheduled_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS arrivals,
    CAST(count(*) FILTER (WHERE (epoch_us(actual_datetime) - epoch_us(scheduled_datetime)) / 60000000.0 > 119) AS BIGINT) AS late_arrivals,
    CAST(count(*) FILTER (WHERE is_telematics_drop) AS BIGINT) AS telematics_drops
FROM c_events WHERE event_type = 'Arrival' AND facility_id IS NOT NULL AND scheduled_datetime IS NOT NULL
GROUP BY 1, 2
