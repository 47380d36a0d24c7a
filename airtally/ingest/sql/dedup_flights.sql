SELECT *, count(*) OVER same_flight AS copies
FROM filed
WINDOW same_flight AS (
  PARTITION BY carrier_code, flight_number, flight_date, origin, tail_number, sched_dep)
QUALIFY row_number() OVER (same_flight ORDER BY flight_id DESC, actual_arr DESC, actual_dep DESC,
                                               sched_arr DESC, destination DESC, distance DESC) = 1
