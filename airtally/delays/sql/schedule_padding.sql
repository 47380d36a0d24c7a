WITH sorted AS (
  SELECT carrier_code, origin, destination, flight_year, count(*) AS flights,
    list_sort(list((sched_block_s - actual_block_s) / 60)) AS minutes
  FROM dated WHERE delay_s IS NOT NULL AND '' NOT IN (carrier_code, origin, destination)
  GROUP BY carrier_code, origin, destination, flight_year)
SELECT * EXCLUDE (minutes), minutes[(flights + 1) // 2] AS median_padding_minutes,
  minutes[(flights + 9) // 10] AS p10_padding_minutes
FROM sorted
