WITH ranked AS (
  SELECT airline_name, manufacturer || ' ' || model || ' (' || flights || ')' AS entry,
    row_number() OVER (PARTITION BY airline_name ORDER BY flights DESC, tail_number) AS place
  FROM us_tails)
SELECT airline_name, '[' || string_agg(entry, ', ' ORDER BY place) || ']' AS aircraft
FROM ranked WHERE place <= 5 GROUP BY airline_name
