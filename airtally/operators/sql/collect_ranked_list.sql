SELECT airline_name, place, manufacturer, model, flights FROM us_top_models
