WITH proposed AS (
  SELECT *,
    CASE WHEN regexp_full_match(COLUMNS('.*(code|origin|nation|tail_number)$'), ' *[A-Za-z0-9]+ *')
         THEN upper(trim(COLUMNS('.*(code|origin|nation|tail_number)$')))
         ELSE COLUMNS('.*(code|origin|nation|tail_number)$') END AS "new_\0",
    coalesce(
      printf('%02d:%02d:%02d',
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)),
      regexp_replace(COLUMNS('.*_(dep|arr)$'), '^([01]\d|2[0-4]):?([0-5]\d)$', '\1:\2:00'))
      AS "new_\0",
    regexp_replace(distance, '^(\d+)\.0+$', '\1') AS new_distance,
    CASE WHEN regexp_full_match(flight_date, '\d\d/\d\d/\d{4}')
           THEN concat_ws('-', flight_date[7:], flight_date[:2], flight_date[4:5])
         WHEN regexp_full_match(flight_date, '\d{8}')
           THEN concat_ws('-', flight_date[:4], flight_date[5:6], flight_date[7:])
         WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d[ T][\d:.]*')
           THEN flight_date[:10] END AS iso_date,
    CASE WHEN iso_date >= '0001' AND TRY_CAST(iso_date AS DATE) IS NOT NULL
         THEN iso_date ELSE flight_date END AS new_flight_date
  FROM flights)
SELECT flight_id, new_carrier_code AS carrier_code, flight_number, new_flight_date AS flight_date,
  new_origin AS origin, new_destination AS destination, new_tail_number AS tail_number,
  new_sched_dep AS sched_dep, new_sched_arr AS sched_arr, new_actual_dep AS actual_dep,
  new_actual_arr AS actual_arr, new_distance AS distance,
  concat_ws(',',
    CASE WHEN new_carrier_code <> p.carrier_code THEN 'carrier_code' END,
    CASE WHEN new_flight_date <> p.flight_date THEN 'flight_date' END,
    CASE WHEN new_origin <> p.origin THEN 'origin' END,
    CASE WHEN new_destination <> p.destination THEN 'destination' END,
    CASE WHEN new_tail_number <> p.tail_number THEN 'tail_number' END,
    CASE WHEN new_sched_dep <> p.sched_dep THEN 'sched_dep' END,
    CASE WHEN new_sched_arr <> p.sched_arr THEN 'sched_arr' END,
    CASE WHEN new_actual_dep <> p.actual_dep THEN 'actual_dep' END,
    CASE WHEN new_actual_arr <> p.actual_arr THEN 'actual_arr' END,
    CASE WHEN new_distance <> p.distance THEN 'distance' END) AS repaired
FROM proposed p
