SELECT airline_name,
  CAST(row_number() OVER (
    PARTITION BY airline_name ORDER BY count(*) DESC, model) AS INTEGER) AS place,
  model, count(*) AS flights, count(DISTINCT tail_number) AS aircraft,
  count(*) / sum(count(*)) OVER (PARTITION BY airline_name) AS share
FROM filed
JOIN (SELECT DISTINCT * FROM us_carriers) USING (carrier_code)
JOIN (SELECT DISTINCT tail_number, model FROM register WHERE model <> '') USING (tail_number)
WHERE tail_number <> ''
GROUP BY airline_name, model QUALIFY place <= 5
