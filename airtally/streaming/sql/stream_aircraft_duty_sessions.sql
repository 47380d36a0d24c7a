WITH gaps AS (
  SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
    PARTITION BY tail_number ORDER BY event_time) AS silence
  FROM timely WHERE event_type IN ('departure', 'arrival') AND tail_number <> ''),
numbered AS (
  SELECT *, count(*) FILTER (silence > 21600000000) OVER (
    PARTITION BY tail_number ORDER BY event_time) AS session_no
  FROM gaps)
SELECT tail_number, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) FILTER (event_type = 'departure') AS departures,
  count(*) FILTER (event_type = 'arrival') AS arrivals
FROM numbered GROUP BY tail_number, session_no
