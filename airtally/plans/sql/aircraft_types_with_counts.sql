SELECT airline_name,
  '[' || string_agg(manufacturer || ' ' || model || ' (' || flights || ')', ', ' ORDER BY place)
      || ']' AS aircraft,
  CAST(count(*) AS INTEGER) AS models
FROM us_top_models GROUP BY airline_name
