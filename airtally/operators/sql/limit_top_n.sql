SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS place,
  origin, count(*) AS departures
FROM filed WHERE contains(flight_date, '1994') AND actual_dep <> ''
GROUP BY origin ORDER BY place LIMIT 3
