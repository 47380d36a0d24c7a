SELECT airline_name || chr(9)
  || '[' || string_agg(manufacturer || ' ' || model, ', ' ORDER BY place) || ']' AS line
FROM us_top_models GROUP BY airline_name
