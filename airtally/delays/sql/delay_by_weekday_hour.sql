SELECT CAST(isodow(flight_day) AS INTEGER) AS day_of_week,
  CAST(sched_dep_s // 3600 % 24 AS INTEGER) AS dep_hour,
  count(*) AS flights, count(*) FILTER (delay_s > 0) AS delayed_flights,
  avg(greatest(dep_diff_s, 0)) / 60 AS avg_dep_minutes,
  avg(greatest(arr_diff_s, 0)) / 60 AS avg_arr_minutes,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM dated WHERE delay_s IS NOT NULL GROUP BY day_of_week, dep_hour
