SELECT airline_name,
  '[' || string_agg(manufacturer || ' ' || model, ', ' ORDER BY place) || ']' AS aircraft
FROM us_top_models GROUP BY airline_name
