SELECT origin, count(*) AS departures
FROM filed WHERE contains(flight_date, '1994') AND actual_dep <> ''
GROUP BY origin ORDER BY departures DESC, origin
