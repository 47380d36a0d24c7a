WITH counted AS (
  SELECT origin, delay_s, count(*) OVER (
    PARTITION BY origin ORDER BY due_s RANGE BETWEEN 1800 PRECEDING AND 1800 FOLLOWING) - 1
    AS nearby_flights
  FROM dated WHERE origin <> '' AND due_s IS NOT NULL)
SELECT origin, nearby_flights, count(*) AS flights, count(delay_s) AS timed_flights,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM counted GROUP BY origin, nearby_flights
