SELECT airline_name, tail_number, manufacturer, model, flights
FROM us_tails ORDER BY airline_name, flights DESC, tail_number
