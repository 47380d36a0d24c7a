WITH shares AS (
  SELECT origin, carrier_code, count(*) AS n, n / sum(n) OVER (PARTITION BY origin) AS share
  FROM filed WHERE '' NOT IN (origin, carrier_code, actual_dep) GROUP BY origin, carrier_code),
airports AS (
  SELECT origin, CAST(sum(n) AS BIGINT) AS departures, count(*) AS carriers,
    first(carrier_code ORDER BY n DESC, carrier_code) AS top_carrier,
    max(share) AS top_share, sum(share * share) AS concentration
  FROM shares GROUP BY origin)
SELECT origin, departures, carriers, top_carrier,
  (SELECT max(airline_name) FROM carriers WHERE carrier_code = top_carrier) AS top_airline_name,
  top_share, concentration
FROM airports
