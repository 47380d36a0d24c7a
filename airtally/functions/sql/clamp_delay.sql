SELECT flight_id,
  CASE WHEN dep_diff_s IS NOT NULL THEN greatest(dep_diff_s, 0) * 1000 END AS dep_delay_ms,
  CASE WHEN arr_diff_s IS NOT NULL THEN greatest(arr_diff_s, 0) * 1000 END AS arr_delay_ms
FROM parsed
