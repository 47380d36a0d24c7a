SELECT flight_id, sched_dep_s * 1000 AS sched_dep_ms, sched_arr_s * 1000 AS sched_arr_ms,
  actual_dep_s * 1000 AS actual_dep_ms, actual_arr_s * 1000 AS actual_arr_ms
FROM parsed
