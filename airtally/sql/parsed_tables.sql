WITH
-- The stored tables, with null text read as empty.
filed AS (SELECT flight_id, coalesce(COLUMNS(* EXCLUDE (flight_id)), '') FROM flights),
carriers AS (SELECT coalesce(COLUMNS(*), '') FROM airlines),
us_carriers AS (SELECT * FROM carriers WHERE country = 'United States'),
register AS (SELECT coalesce(COLUMNS(*), '') FROM aircrafts),

-- Flights with their day, miles and clocks in seconds; each is null where it cannot be read.
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d') AND flight_date >= '0001'
         THEN TRY_CAST(flight_date AS DATE) END AS flight_day,
    CASE WHEN regexp_full_match(distance, '\d{1,5}')
         THEN nullif(TRY_CAST(distance AS INTEGER), 0) END AS miles,
    len([c FOR c IN [sched_dep, sched_arr, actual_dep, actual_arr]
         IF c <> '' AND NOT regexp_matches(c, '^\s*\d+:\d+:\d')]) > 0 AS unreadable_clock,
    TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT) * 3600
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)
      AS "\0_s"
  FROM filed),
parsed AS (
  SELECT *,
    CAST(year(flight_day) AS INTEGER) AS flight_year,
    strftime(flight_day, '%Y-%m') AS flight_month,
    actual_dep_s - sched_dep_s AS dep_diff_s,
    actual_arr_s - sched_arr_s AS arr_diff_s,
    CASE WHEN dep_diff_s + arr_diff_s IS NOT NULL
         THEN greatest(dep_diff_s, 0) + greatest(arr_diff_s, 0) END AS delay_s,
    -- The differences moved by whole days into [-12h, 12h).
    (dep_diff_s % 86400 + 86400 + 43200) % 86400 - 43200 AS dep_late_s,
    (arr_diff_s % 86400 + 86400 + 43200) % 86400 - 43200 AS arr_late_s,
    ((sched_arr_s - sched_dep_s) % 86400 + 86400) % 86400 AS sched_block_s,
    ((actual_arr_s - actual_dep_s) % 86400 + 86400) % 86400 AS actual_block_s,
    (flight_day - DATE '1970-01-01') * 86400 + sched_dep_s AS due_s
  FROM typed),
dated AS (SELECT * FROM parsed WHERE flight_day IS NOT NULL),

-- The US airlines' tails, each credited to one airline.
us_tails AS (
  SELECT tail_number, unnest(max({'airline_name': airline_name, 'manufacturer': manufacturer,
                                  'model': model})), count(*) AS flights
  FROM filed JOIN us_carriers USING (carrier_code) JOIN register USING (tail_number)
  GROUP BY tail_number),
us_model_tails AS (
  SELECT * FROM us_tails
  QUALIFY row_number() OVER (
    PARTITION BY airline_name, model ORDER BY flights DESC, tail_number) = 1),
us_top_models AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY airline_name ORDER BY flights DESC, tail_number) AS INTEGER) AS place
  FROM us_model_tails QUALIFY place <= 5),

-- The data lines of the raw files in fields; a field beyond the end of its line is null.
csv_flight_text AS (
  SELECT file_name, line_no, size_label, f[1] AS flight_id, f[2] AS carrier_code,
    f[3] AS flight_number, f[4] AS flight_date, f[5] AS origin, f[6] AS destination,
    f[7] AS tail_number, f[8] AS sched_dep, f[9] AS sched_arr, f[10] AS actual_dep,
    f[11] AS actual_arr, f[12] AS distance
  FROM (SELECT *, string_split(line_text, ',') AS f FROM flight_lines WHERE line_no <> 1)),
csv_flights AS (
  SELECT *,
    TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT) * 3600
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)
      AS "\0_s"
  FROM csv_flight_text),
csv_delays AS (
  SELECT *,
    greatest(actual_dep_s - sched_dep_s, 0) + greatest(actual_arr_s - sched_arr_s, 0) AS delay_s
  FROM csv_flights
  WHERE sched_dep_s + sched_arr_s + actual_dep_s + actual_arr_s IS NOT NULL),
csv_carriers AS (
  SELECT f[1] AS carrier_code, f[2] AS airline_name, f[3] AS country
  FROM (SELECT string_split(line_text, ',') AS f FROM airline_lines WHERE line_no <> 1)
  WHERE len(f) >= 3),
csv_register AS (
  SELECT f[1] AS tail_number, f[3] AS manufacturer, f[5] AS model
  FROM (SELECT string_split(line_text, ',') AS f FROM aircraft_lines WHERE line_no <> 1)
  WHERE len(f) >= 5),

-- The flights after all corrections.
winning_changes AS (
  SELECT * FROM flight_corrections WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1),
corrected AS (
  SELECT * FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM winning_changes)
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_type, changed_at) FROM winning_changes WHERE change_type = 'upsert'),

-- Gate messages that came within two hours, each once.
timely AS (
  SELECT DISTINCT * FROM gate_events
  WHERE epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 7200000000)
