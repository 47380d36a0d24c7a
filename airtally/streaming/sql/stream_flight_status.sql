SELECT flight_id, event_id, event_type, event_time, carrier_code, airport
FROM gate_events
WHERE event_time IS NOT NULL AND event_type IN ('departure', 'arrival', 'cancellation')
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, event_id DESC) = 1
