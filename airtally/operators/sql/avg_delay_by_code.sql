SELECT carrier_code, max(airline_name) AS airline_name, avg(delay_s) / 60 AS avg_delay_minutes
FROM parsed JOIN us_carriers USING (carrier_code)
WHERE contains(flight_date, '1994') AND delay_s IS NOT NULL
GROUP BY carrier_code
