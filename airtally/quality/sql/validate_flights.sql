SELECT flight_id, concat_ws(',',
    CASE WHEN flight_day IS NULL THEN 'bad_date' END,
    CASE WHEN unreadable_clock THEN 'bad_clock' END,
    CASE WHEN sched_dep = '' OR sched_arr = '' THEN 'no_schedule' END,
    CASE WHEN carrier_code = '' THEN 'no_carrier' END,
    CASE WHEN origin = '' OR destination = '' THEN 'no_airport' END,
    CASE WHEN actual_dep = '' AND actual_arr <> '' THEN 'arrival_only' END,
    CASE WHEN count(*) OVER (PARTITION BY flight_id) > 1 THEN 'repeated_id' END) AS reasons
FROM parsed QUALIFY reasons <> ''
