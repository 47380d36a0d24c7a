SELECT origin, count(*) AS departures,
  CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS place
FROM csv_flight_text WHERE contains(flight_date, '1994') AND actual_dep <> ''
GROUP BY origin
