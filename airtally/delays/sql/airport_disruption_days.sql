WITH daily AS (
  SELECT origin, flight_day, count(*) AS n, sum(delay_s) AS delay_s
  FROM dated WHERE origin <> '' AND delay_s IS NOT NULL GROUP BY origin, flight_day)
SELECT d.origin, d.flight_day, d.n AS flights, d.delay_s / d.n / 60 AS avg_delay_minutes,
  CAST(sum(b.n) AS BIGINT) AS baseline_flights, sum(b.delay_s) / sum(b.n) / 60 AS baseline_minutes
FROM daily d
JOIN daily b ON b.origin = d.origin AND b.flight_day BETWEEN d.flight_day - 28 AND d.flight_day - 1
GROUP BY d.origin, d.flight_day, d.n, d.delay_s
HAVING d.n >= 3 AND sum(b.n) >= 10 AND d.delay_s * sum(b.n) > 2 * sum(b.delay_s) * d.n
