WITH windowed AS (
  SELECT coalesce(carrier_code, '') AS carrier_code,
    to_timestamp((floor(epoch_us(event_time) / 3600000000) - unnest([0, 1, 2])) * 3600)
      AS window_start,
    greatest(epoch_us(event_time) - epoch_us(scheduled_at), 0) / 60000000 AS minutes
  FROM timely WHERE event_type = 'departure' AND scheduled_at IS NOT NULL)
SELECT carrier_code, window_start, count(*) AS departures,
  count(*) FILTER (minutes >= 15) AS delayed_departures, avg(minutes) AS avg_delay_minutes,
  departures >= 3 AND delayed_departures * 2 > departures AS alert
FROM windowed GROUP BY carrier_code, window_start
