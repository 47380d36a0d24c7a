SELECT carrier_code, airline_name, flight_date, sched_dep, sched_arr, actual_dep, actual_arr
FROM filed JOIN us_carriers USING (carrier_code)
