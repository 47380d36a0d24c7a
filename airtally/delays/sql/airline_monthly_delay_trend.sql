WITH monthly AS (
  SELECT carrier_code, flight_month, date_trunc('month', flight_day) AS first_day,
    count(*) AS flights, sum(delay_s) / 60 AS minutes
  FROM dated WHERE delay_s IS NOT NULL GROUP BY ALL)
SELECT carrier_code, flight_month, flights, minutes / flights AS avg_delay_minutes,
  (SELECT o.minutes / o.flights FROM monthly o
   WHERE o.carrier_code = m.carrier_code AND o.first_day = m.first_day - INTERVAL 1 MONTH)
    AS previous_month_minutes,
  (SELECT o.minutes / o.flights FROM monthly o
   WHERE o.carrier_code = m.carrier_code AND o.first_day = m.first_day - INTERVAL 1 YEAR)
    AS previous_year_minutes,
  (SELECT sum(o.minutes) / sum(o.flights) FROM monthly o
   WHERE o.carrier_code = m.carrier_code
     AND o.first_day BETWEEN date_trunc('year', m.first_day) AND m.first_day)
    AS year_to_date_minutes
FROM monthly m
