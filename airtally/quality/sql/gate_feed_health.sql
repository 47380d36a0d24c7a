SELECT coalesce(airport, '') AS airport, count(DISTINCT event_id) AS messages,
  count(*) - messages AS repeats,
  count(DISTINCT event_id) FILTER (lateness BETWEEN 0 AND 7200000000) AS timely,
  count(DISTINCT event_id) FILTER (lateness > 7200000000) AS too_late,
  count(DISTINCT event_id) FILTER (lateness < 0) AS clock_ahead,
  count(DISTINCT event_id) FILTER (event_time IS NULL) AS untimed
FROM (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS lateness FROM gate_events)
GROUP BY 1
