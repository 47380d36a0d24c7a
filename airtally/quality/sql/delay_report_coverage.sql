WITH outcomes AS (
  SELECT carrier_code, CASE
    WHEN NOT contains(flight_date, '1994') THEN 'other_year'
    WHEN '' IN (sched_dep, sched_arr, actual_dep, actual_arr) THEN 'missing_clock'
    WHEN unreadable_clock THEN 'unreadable_clock'
    WHEN carrier_code NOT IN (SELECT carrier_code FROM carriers) THEN 'unknown_carrier'
    WHEN carrier_code NOT IN (SELECT carrier_code FROM us_carriers) THEN 'other_country'
    ELSE 'counted' END AS outcome
  FROM parsed)
SELECT carrier_code, outcome, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY carrier_code) AS share
FROM outcomes GROUP BY carrier_code, outcome
