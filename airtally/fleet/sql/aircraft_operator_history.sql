WITH operators AS (
  SELECT tail_number, flight_day, carrier_code
  FROM dated WHERE tail_number <> '' AND carrier_code <> ''
  GROUP BY tail_number, flight_day, carrier_code
  QUALIFY row_number() OVER (
    PARTITION BY tail_number, flight_day ORDER BY count(*) DESC, carrier_code) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY flight_day)
    - row_number() OVER (PARTITION BY tail_number, carrier_code ORDER BY flight_day) AS run
  FROM operators)
SELECT tail_number, min(flight_day) AS valid_from,
  lead(min(flight_day)) OVER (PARTITION BY tail_number ORDER BY min(flight_day)) AS valid_to,
  carrier_code, count(*) AS flying_days
FROM runs GROUP BY tail_number, carrier_code, run
