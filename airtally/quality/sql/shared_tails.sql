SELECT tail_number, airline_name, count(*) AS flights,
  count(*) / sum(count(*)) OVER tail AS share,
  airline_name = max(airline_name) OVER tail AS credited
FROM filed JOIN (SELECT DISTINCT * FROM us_carriers) USING (carrier_code)
WHERE tail_number <> ''
GROUP BY tail_number, airline_name
WINDOW tail AS (PARTITION BY tail_number)
QUALIFY count(*) OVER tail > 1
