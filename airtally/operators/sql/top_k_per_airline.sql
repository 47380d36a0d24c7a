SELECT airline_name, tail_number, manufacturer, model, flights,
  CAST(row_number() OVER (
    PARTITION BY airline_name ORDER BY flights DESC, tail_number) AS INTEGER) AS place
FROM us_tails QUALIFY place <= 5
