WITH sorted AS (
  SELECT carrier_code, flight_year, count(*) AS n, list(delay_s / 60 ORDER BY delay_s) AS minutes
  FROM dated WHERE delay_s IS NOT NULL GROUP BY carrier_code, flight_year)
SELECT carrier_code, flight_year, n AS flights,
  minutes[(50 * n + 99) // 100] AS p50_minutes, minutes[(90 * n + 99) // 100] AS p90_minutes,
  minutes[(99 * n + 99) // 100] AS p99_minutes, minutes[n] AS max_minutes
FROM sorted
