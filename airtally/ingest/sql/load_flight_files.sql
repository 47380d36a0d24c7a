SELECT file_name, line_no, flight_id, carrier_code, flight_number, flight_date, origin,
  destination, tail_number, sched_dep_s * 1000 AS sched_dep_ms, sched_arr_s * 1000 AS sched_arr_ms,
  actual_dep_s * 1000 AS actual_dep_ms, actual_arr_s * 1000 AS actual_arr_ms, distance,
  CASE WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d') AND flight_date >= '0001'
       THEN CAST(year(TRY_CAST(flight_date AS DATE)) AS INTEGER) END AS flight_year
FROM csv_flights WHERE actual_arr IS NOT NULL
