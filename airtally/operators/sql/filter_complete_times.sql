SELECT * FROM flights
WHERE sched_dep <> '' AND sched_arr <> '' AND actual_dep <> '' AND actual_arr <> ''
