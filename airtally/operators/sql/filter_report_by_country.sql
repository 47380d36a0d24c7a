WITH tails AS (
  SELECT tail_number, count(*) AS n,
    unnest(max({'airline_name': airline_name, 'manufacturer': manufacturer, 'model': model,
                'country': country}))
  FROM filed JOIN carriers USING (carrier_code) JOIN register USING (tail_number)
  GROUP BY tail_number),
models AS (
  SELECT * FROM tails
  QUALIFY row_number() OVER (
    PARTITION BY airline_name, country, model ORDER BY n DESC, tail_number) = 1)
SELECT airline_name,
  '[' || array_to_string(list(manufacturer || ' ' || model ORDER BY n DESC, tail_number)[:5], ', ')
      || ']' AS aircraft
FROM models GROUP BY airline_name, country HAVING country = 'United States'
