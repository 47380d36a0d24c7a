WITH served AS (
  SELECT *, count(*) OVER (PARTITION BY carrier_code) AS routes
  FROM (SELECT DISTINCT carrier_code, list_sort([origin, destination]) AS route FROM filed
        WHERE '' NOT IN (carrier_code, origin, destination) AND origin <> destination))
SELECT a.carrier_code AS carrier_a, b.carrier_code AS carrier_b,
  a.routes AS routes_a, b.routes AS routes_b, count(*) AS shared_routes,
  count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM served a JOIN served b ON a.route = b.route AND a.carrier_code < b.carrier_code
GROUP BY a.carrier_code, b.carrier_code, a.routes, b.routes
