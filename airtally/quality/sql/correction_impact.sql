WITH seconds AS (
  SELECT coalesce(carrier_code, '') AS carrier_code, as_filed,
    TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT) * 3600
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)
      AS "\0_s"
  FROM (SELECT *, true AS as_filed FROM flights
        UNION ALL BY NAME SELECT *, false AS as_filed FROM corrected)
  WHERE contains(flight_date, '1994')),
delays AS (
  SELECT *,
    greatest(actual_dep_s - sched_dep_s, 0) + greatest(actual_arr_s - sched_arr_s, 0) AS delay_s
  FROM seconds WHERE sched_dep_s + sched_arr_s + actual_dep_s + actual_arr_s IS NOT NULL)
SELECT carrier_code,
  count(*) FILTER (as_filed) AS filed_flights,
  avg(delay_s) FILTER (as_filed) / 60 AS filed_minutes,
  count(*) FILTER (NOT as_filed) AS corrected_flights,
  avg(delay_s) FILTER (NOT as_filed) / 60 AS corrected_minutes
FROM delays GROUP BY carrier_code
