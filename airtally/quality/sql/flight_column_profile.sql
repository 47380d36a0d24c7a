WITH names AS (
  SELECT column_name FROM (DESCRIBE flights) WHERE column_name <> 'flight_id'),
counted AS (
  SELECT column_name, value, count(*) AS n
  FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (flight_id))))
  GROUP BY column_name, value)
SELECT column_name,
  CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_rows,
  CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_rows,
  CAST(coalesce(sum(n) FILTER (value <> ''), 0) AS BIGINT) AS filled_rows,
  count(*) FILTER (value <> '') AS distinct_values,
  CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_length,
  first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
  coalesce(max(n) FILTER (value <> ''), 0) AS top_rows
FROM names LEFT JOIN counted USING (column_name) GROUP BY column_name
