WITH daily AS (
  SELECT origin, flight_day, count(*) AS n, sum(delay_s) AS delay_s
  FROM dated WHERE origin <> '' AND delay_s IS NOT NULL GROUP BY origin, flight_day),
calendar AS (
  SELECT origin,
    CAST(unnest(generate_series(min(flight_day), max(flight_day), INTERVAL 1 DAY)) AS DATE)
      AS flight_day
  FROM daily GROUP BY origin)
SELECT origin, flight_day, coalesce(n, 0) AS flights,
  CAST(coalesce(sum(n) OVER week, 0) AS BIGINT) AS week_flights,
  sum(delay_s) OVER week / sum(n) OVER week / 60 AS week_avg_minutes
FROM calendar LEFT JOIN daily USING (origin, flight_day)
WINDOW week AS (PARTITION BY origin ORDER BY flight_day ROWS 6 PRECEDING)
