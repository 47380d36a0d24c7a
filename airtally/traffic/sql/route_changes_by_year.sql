WITH served AS (
  SELECT DISTINCT carrier_code, origin, destination, flight_year
  FROM dated WHERE '' NOT IN (carrier_code, origin, destination))
SELECT carrier_code, flight_year, count(*) FILTER (was IS NULL) AS opened,
  count(*) FILTER (now AND was) AS kept, count(*) FILTER (now IS NULL) AS dropped
FROM (SELECT *, true AS now FROM served)
FULL JOIN (SELECT * REPLACE (flight_year + 1 AS flight_year), true AS was FROM served)
  USING (carrier_code, origin, destination, flight_year)
WHERE flight_year IN (SELECT flight_year FROM served INTERSECT SELECT flight_year + 1 FROM served)
GROUP BY carrier_code, flight_year
