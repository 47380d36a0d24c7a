WITH bad AS (
  SELECT carrier_code, origin, destination, flight_month,
    flight_year * 12 + month(flight_day) AS month_no, count(*) AS n, sum(delay_s) AS seconds
  FROM dated
  WHERE delay_s IS NOT NULL AND '' NOT IN (carrier_code, origin, destination)
  GROUP BY carrier_code, origin, destination, flight_month, month_no
  QUALIFY seconds * sum(n) OVER (PARTITION BY month_no)
    > sum(seconds) OVER (PARTITION BY month_no) * n),
runs AS (
  SELECT *, month_no - row_number() OVER (
    PARTITION BY carrier_code, origin, destination ORDER BY month_no) AS run
  FROM bad)
SELECT carrier_code, origin, destination, min(flight_month) AS first_month,
  max(flight_month) AS last_month, CAST(count(*) AS INTEGER) AS months,
  CAST(sum(n) AS BIGINT) AS flights, sum(seconds) / sum(n) / 60 AS avg_delay_minutes
FROM runs GROUP BY carrier_code, origin, destination, run HAVING count(*) >= 2
