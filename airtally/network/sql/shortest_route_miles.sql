WITH RECURSIVE links AS (
  SELECT origin, destination, CAST(min(miles) AS BIGINT) AS direct_miles
  FROM parsed WHERE '' NOT IN (origin, destination) AND origin <> destination AND miles IS NOT NULL
  GROUP BY origin, destination),
best(origin, destination, miles, legs) USING KEY (origin, destination) AS (
  SELECT *, 1 FROM links
  UNION ALL
  SELECT b.origin, l.destination, min(b.miles + l.direct_miles), min(b.legs) + 1
  FROM best b
  JOIN links l ON l.origin = b.destination AND l.destination <> b.origin
  LEFT JOIN recurring.best known ON known.origin = b.origin AND known.destination = l.destination
  WHERE known.miles IS NULL OR b.miles + l.direct_miles < known.miles
  GROUP BY b.origin, l.destination)
SELECT * FROM best LEFT JOIN links USING (origin, destination)
