WITH RECURSIVE links AS (
  SELECT DISTINCT carrier_code, flight_month,
    unnest([origin, destination]) AS airport, unnest([destination, origin]) AS other
  FROM dated
  WHERE '' NOT IN (carrier_code, actual_dep, origin, destination) AND origin <> destination),
reach(carrier_code, flight_month, airport, other) AS (
  SELECT * FROM links
  UNION
  SELECT r.carrier_code, r.flight_month, r.airport, l.other
  FROM reach r JOIN links l
    ON l.carrier_code = r.carrier_code AND l.flight_month = r.flight_month AND l.airport = r.other)
SELECT carrier_code, flight_month, airport, min(other) AS component, count(*) AS component_airports
FROM reach GROUP BY carrier_code, flight_month, airport
