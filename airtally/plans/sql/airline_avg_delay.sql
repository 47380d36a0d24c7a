SELECT carrier_code, max(airline_name) AS airline_name, avg(delay_s) / 60 AS avg_delay_minutes
FROM csv_delays JOIN csv_carriers USING (carrier_code)
WHERE contains(flight_date, '1994') AND country = 'United States'
GROUP BY carrier_code
