WITH seconds AS (
  SELECT coalesce(carrier_code, '') AS carrier_code, flight_date[:7] AS flight_month,
    TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT) * 3600
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)
      AS "\0_s"
  FROM corrected
  WHERE regexp_full_match(flight_date, '\d{4}-\d\d-\d\d') AND flight_date >= '0001'
    AND TRY_CAST(flight_date AS DATE) IS NOT NULL),
delays AS (
  SELECT *, CASE WHEN sched_dep_s + sched_arr_s + actual_dep_s + actual_arr_s IS NOT NULL THEN
    greatest(actual_dep_s - sched_dep_s, 0) + greatest(actual_arr_s - sched_arr_s, 0) END AS delay_s
  FROM seconds)
SELECT carrier_code, flight_month, count(*) AS flights, count(delay_s) AS timed_flights,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM delays GROUP BY carrier_code, flight_month
