SELECT tail_number, flight_month, count(*) AS flights,
  CAST(count(DISTINCT flight_day) AS INTEGER) AS flying_days,
  sum(actual_block_s) / 3600 AS block_hours,
  sum(sum(actual_block_s)) OVER (PARTITION BY tail_number ORDER BY flight_month) / 3600
    AS total_block_hours
FROM dated WHERE tail_number <> '' AND actual_block_s IS NOT NULL
GROUP BY tail_number, flight_month
