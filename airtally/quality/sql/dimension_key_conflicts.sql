WITH listed AS (
  SELECT 'carrier' AS key_kind, carrier_code AS key_value, count(*) AS listed_rows,
    count(DISTINCT (airline_name, country)) AS variants,
    (SELECT count(*) FROM filed WHERE filed.carrier_code = carriers.carrier_code) AS flights
  FROM carriers GROUP BY carrier_code
  UNION ALL
  SELECT 'tail', tail_number, count(*), count(DISTINCT (manufacturer, model)),
    (SELECT count(*) FROM filed WHERE filed.tail_number = register.tail_number)
  FROM register GROUP BY tail_number)
SELECT *, flights * (listed_rows - 1) AS extra_rows FROM listed WHERE listed_rows > 1
