SELECT airline_name, tail_number, manufacturer, model, flights FROM us_tails
