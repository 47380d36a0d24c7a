SELECT carrier_code, count(*) AS flights,
  count(*) FILTER (dep_late_s <> dep_diff_s OR arr_late_s <> arr_diff_s) AS shifted_flights,
  avg(delay_s) / 60 AS plain_avg_minutes,
  avg(greatest(dep_late_s, 0) + greatest(arr_late_s, 0)) / 60 AS corrected_avg_minutes
FROM parsed SEMI JOIN us_carriers USING (carrier_code)
WHERE contains(flight_date, '1994') AND delay_s IS NOT NULL
GROUP BY carrier_code
