SELECT CAST(grouping(flight_year, carrier_code, origin) AS INTEGER) AS grouping_level,
  flight_year, carrier_code, origin, count(*) AS flights, count(delay_s) AS timed_flights,
  avg(delay_s) / 60 AS avg_delay_minutes, count(DISTINCT nullif(tail_number, '')) AS aircraft
FROM dated GROUP BY CUBE (flight_year, carrier_code, origin) HAVING count(*) > 0
