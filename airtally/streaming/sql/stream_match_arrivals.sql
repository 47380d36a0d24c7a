SELECT d.flight_id, d.event_id AS departure_id, d.airport AS origin, d.event_time AS departed_at,
  a.event_id AS arrival_id, a.airport AS destination, a.event_time AS arrived_at,
  (epoch_us(a.event_time) - epoch_us(d.event_time)) / 60000000 AS block_minutes
FROM timely d
LEFT JOIN timely a ON a.flight_id = d.flight_id AND a.event_type = 'arrival'
  AND epoch_us(a.event_time) - epoch_us(d.event_time) BETWEEN 1 AND 43200000000
WHERE d.event_type = 'departure'
