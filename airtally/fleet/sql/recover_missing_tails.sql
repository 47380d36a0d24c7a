WITH used AS (
  SELECT *, row_number() OVER () AS record, tail_number IN ('', 'UNKNOWN') AS tailless
  FROM dated WHERE '' NOT IN (carrier_code, origin, destination) AND due_s IS NOT NULL),
legs AS (
  SELECT *, row_number() OVER (
    PARTITION BY tail_number ORDER BY due_s, origin, destination, carrier_code) AS leg
  FROM (SELECT DISTINCT tail_number, due_s, origin, destination, carrier_code
        FROM used WHERE NOT tailless)),
gaps AS (
  SELECT a.tail_number, a.carrier_code, a.destination AS landed, b.origin AS resumed,
    a.due_s AS since, b.due_s AS till
  FROM legs a JOIN legs b ON a.tail_number = b.tail_number AND b.leg = a.leg + 1
  WHERE a.carrier_code = b.carrier_code AND b.due_s - a.due_s <= 86400)
SELECT flight_id, count(DISTINCT g.tail_number) AS candidates,
  CASE WHEN candidates = 1 THEN max(g.tail_number) END AS recovered_tail
FROM used f LEFT JOIN gaps g
  ON g.carrier_code = f.carrier_code AND landed = origin AND resumed = destination
 AND since < due_s AND due_s < till
WHERE tailless GROUP BY record, flight_id
