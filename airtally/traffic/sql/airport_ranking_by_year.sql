WITH ranked AS (
  SELECT flight_year, origin, count(*) AS departures,
    count(*) / sum(count(*)) OVER (PARTITION BY flight_year) AS share,
    CAST(row_number() OVER (
      PARTITION BY flight_year ORDER BY count(*) DESC, origin) AS INTEGER) AS place
  FROM dated WHERE actual_dep <> '' GROUP BY flight_year, origin)
SELECT now.*, was.place AS previous_place, was.departures AS previous_departures
FROM ranked now
LEFT JOIN ranked was ON was.origin = now.origin AND was.flight_year = now.flight_year - 1
