WITH legs AS (
  SELECT *, row_number() OVER (
    PARTITION BY tail_number, flight_day ORDER BY sched_dep_s, origin, dep_late_s) AS leg
  FROM (SELECT DISTINCT tail_number, flight_day, sched_dep_s, origin, dep_late_s
        FROM dated WHERE tail_number <> '' AND dep_late_s IS NOT NULL)),
late AS (
  SELECT *, leg - row_number() OVER (PARTITION BY tail_number, flight_day ORDER BY leg) AS run
  FROM legs WHERE dep_late_s >= 900)
SELECT tail_number, flight_day, CAST(min(leg) AS INTEGER) AS first_leg,
  arg_min(origin, leg) AS first_origin, arg_min(dep_late_s, leg) / 60 AS first_late_minutes,
  CAST(count(*) AS INTEGER) AS legs, sum(dep_late_s) / 60 AS total_late_minutes
FROM late GROUP BY tail_number, flight_day, run HAVING count(*) >= 2
