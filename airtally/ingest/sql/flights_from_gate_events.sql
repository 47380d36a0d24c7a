WITH latest AS (
  SELECT *,
    strftime(make_timestamp(epoch_us(scheduled_at)), '%Y-%m-%d') AS due_day,
    strftime(make_timestamp(epoch_us(scheduled_at)), '%H:%M:%S') AS due,
    strftime(make_timestamp(epoch_us(event_time)), '%H:%M:%S') AS happened
  FROM gate_events WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY flight_id, event_type ORDER BY event_time DESC, event_id DESC) = 1),
leads AS (
  SELECT * FROM latest WHERE event_type IN ('departure', 'cancellation')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_type DESC) = 1),
records AS (
  SELECT l.flight_id, l.carrier_code, l.due_day AS flight_date, l.airport AS origin,
    a.airport AS destination, l.tail_number, l.due AS sched_dep, a.due AS sched_arr,
    CASE WHEN l.event_type = 'departure' THEN l.happened END AS actual_dep,
    a.happened AS actual_arr
  FROM leads l LEFT JOIN latest a ON a.flight_id = l.flight_id AND a.event_type = 'arrival')
SELECT flight_id, coalesce(COLUMNS(* EXCLUDE (flight_id)), '') FROM records
