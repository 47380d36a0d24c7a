SELECT airline_name, place, tail_number, manufacturer, model, flights FROM us_top_models
