WITH tails AS (
  SELECT size_label, tail_number, count(*) AS n,
    unnest(max({'airline_name': airline_name, 'manufacturer': manufacturer, 'model': model}))
  FROM csv_flight_text JOIN csv_carriers USING (carrier_code) JOIN csv_register USING (tail_number)
  WHERE country = 'United States' GROUP BY size_label, tail_number),
models AS (
  SELECT * FROM tails
  QUALIFY row_number() OVER (
    PARTITION BY size_label, airline_name, model ORDER BY n DESC, tail_number) = 1)

SELECT size_label, 1 AS task,
  CAST(row_number() OVER (
    PARTITION BY size_label ORDER BY count(*) DESC, origin) AS INTEGER) AS line_no,
  origin AS subject, CAST(count(*) AS DOUBLE) AS amount, CAST(NULL AS VARCHAR) AS aircraft
FROM csv_flight_text WHERE contains(flight_date, '1994') AND actual_dep <> ''
GROUP BY size_label, origin
QUALIFY row_number() OVER (PARTITION BY size_label ORDER BY count(*) DESC, origin) <= 3

UNION ALL
SELECT size_label, 2,
  CAST(row_number() OVER (
    PARTITION BY size_label ORDER BY max(airline_name), carrier_code) AS INTEGER),
  max(airline_name), avg(delay_s) / 60, NULL
FROM csv_delays JOIN csv_carriers USING (carrier_code)
WHERE contains(flight_date, '1994') AND country = 'United States'
GROUP BY size_label, carrier_code

UNION ALL
SELECT size_label, 3,
  CAST(row_number() OVER (PARTITION BY size_label ORDER BY airline_name) AS INTEGER),
  airline_name, NULL,
  '[' || array_to_string(list(manufacturer || ' ' || model ORDER BY n DESC, tail_number)[:5], ', ')
      || ']'
FROM models GROUP BY size_label, airline_name
