SELECT flight_id, dep_diff_s * 1000 AS dep_diff_ms, arr_diff_s * 1000 AS arr_diff_ms
FROM parsed
