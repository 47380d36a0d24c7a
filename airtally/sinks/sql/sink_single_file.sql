SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS line_no,
  origin || chr(9) || count(*) AS line
FROM filed WHERE contains(flight_date, '1994') AND actual_dep <> ''
GROUP BY origin
