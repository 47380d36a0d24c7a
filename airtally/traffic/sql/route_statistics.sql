WITH counted AS (
  SELECT *, count(miles) OVER (PARTITION BY origin, destination, miles) AS filed_so
  FROM parsed WHERE origin <> '' AND destination <> '')
SELECT origin, destination, count(*) AS flights, count(*) FILTER (actual_dep = '') AS cancelled,
  count(DISTINCT nullif(carrier_code, '')) AS carriers,
  first(miles ORDER BY filed_so DESC, miles) AS usual_miles,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM counted GROUP BY origin, destination
