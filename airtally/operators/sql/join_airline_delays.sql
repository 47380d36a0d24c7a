SELECT carrier_code, airline_name, delay_s * 1000 AS delay_ms
FROM parsed JOIN us_carriers USING (carrier_code)
WHERE contains(flight_date, '1994') AND delay_s IS NOT NULL
