WITH RECURSIVE links AS (
  SELECT DISTINCT carrier_code, origin, destination
  FROM filed WHERE '' NOT IN (carrier_code, origin, destination) AND origin <> destination),
reach(carrier_code, origin, destination, legs) USING KEY (carrier_code, origin, destination) AS (
  SELECT *, 1 FROM links
  UNION ALL
  SELECT DISTINCT r.carrier_code, r.origin, l.destination, r.legs + 1
  FROM reach r
  JOIN links l ON l.carrier_code = r.carrier_code AND l.origin = r.destination
  ANTI JOIN recurring.reach known ON known.carrier_code = r.carrier_code
    AND known.origin = r.origin AND known.destination = l.destination
  WHERE l.destination <> r.origin)
SELECT * FROM reach
