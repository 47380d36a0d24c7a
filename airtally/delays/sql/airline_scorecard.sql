SELECT carrier_code, flight_year, airline_name, count(*) AS flights,
  count(*) FILTER (actual_dep = '') AS cancelled,
  count(*) FILTER (actual_dep <> '' AND actual_arr = '') AS diverted,
  count(delay_s) AS timed_flights,
  count(*) FILTER (delay_s = 0) AS punctual_flights,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM dated
JOIN (SELECT carrier_code, max(airline_name) AS airline_name FROM us_carriers GROUP BY carrier_code)
  USING (carrier_code)
GROUP BY carrier_code, flight_year, airline_name
