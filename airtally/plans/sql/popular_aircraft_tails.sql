WITH tails AS (
  SELECT tail_number, count(*) AS n,
    unnest(max({'airline_name': airline_name, 'manufacturer': manufacturer, 'model': model}))
  FROM csv_flight_text JOIN csv_carriers USING (carrier_code) JOIN csv_register USING (tail_number)
  WHERE country = 'United States' GROUP BY tail_number)
SELECT airline_name,
  '[' || array_to_string(list(manufacturer || ' ' || model ORDER BY n DESC, tail_number)[:5], ', ')
      || ']' AS aircraft
FROM tails GROUP BY airline_name
