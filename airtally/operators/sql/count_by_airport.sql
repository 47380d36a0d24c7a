SELECT origin, count(*) AS departures FROM filed GROUP BY origin
