SELECT carrier_code, flight_date, sched_dep, sched_arr, actual_dep, actual_arr
FROM csv_flight_text WHERE actual_arr IS NOT NULL
