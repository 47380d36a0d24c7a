SELECT row_number() OVER (ORDER BY airline_name, flights DESC, tail_number) AS list_position,
  airline_name, tail_number, manufacturer, model, flights
FROM us_tails
