SELECT flight_id, delay_s * 1000 AS delay_ms, delay_s / 60 AS delay_minutes
FROM parsed
