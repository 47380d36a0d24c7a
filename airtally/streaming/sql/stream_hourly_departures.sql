SELECT coalesce(airport, '') AS airport,
  to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start,
  count(*) AS departures,
  count(*) FILTER (epoch_us(event_time) - epoch_us(scheduled_at) >= 900000000) AS delayed_departures
FROM timely WHERE event_type = 'departure' GROUP BY 1, 2
