SELECT flight_id, carrier_code, airline_name, flight_date,
  dep_diff_s * 1000 AS dep_diff_ms, arr_diff_s * 1000 AS arr_diff_ms, delay_s / 60 AS delay_minutes
FROM parsed JOIN us_carriers USING (carrier_code)
WHERE delay_s IS NOT NULL
