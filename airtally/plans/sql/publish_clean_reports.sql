WITH repaired AS (
  SELECT file_name, line_no, flight_number,
    CASE WHEN regexp_full_match(COLUMNS('.*(code|origin|tail_number)$'), ' *[A-Za-z0-9]+ *')
         THEN upper(trim(COLUMNS('.*(code|origin|tail_number)$')))
         ELSE COLUMNS('.*(code|origin|tail_number)$') END AS "\0",
    coalesce(
      printf('%02d:%02d:%02d',
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*(\d+):\d+:\d', 1) AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:(\d+)', 1) AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\s*\d+:\d+:(\d+)', 1) AS BIGINT)),
      regexp_replace(COLUMNS('.*_(dep|arr)$'), '^([01]\d|2[0-4]):?([0-5]\d)$', '\1:\2:00'))
      AS "\0",
    CASE WHEN regexp_full_match(flight_date, '\d\d/\d\d/\d{4}')
           THEN concat_ws('-', flight_date[7:], flight_date[:2], flight_date[4:5])
         WHEN regexp_full_match(flight_date, '\d{8}')
           THEN concat_ws('-', flight_date[:4], flight_date[5:6], flight_date[7:])
         WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d([ T][\d:.]*)?')
           THEN flight_date[:10] END AS iso_date
  FROM csv_flight_text),
judged AS (
  SELECT *, CASE
    WHEN actual_arr IS NULL OR iso_date < '0001' OR TRY_CAST(iso_date AS DATE) IS NULL
      THEN 'quarantined'
    WHEN row_number() OVER (
      PARTITION BY actual_arr IS NULL, carrier_code, flight_number, iso_date, origin, tail_number,
        sched_dep
      ORDER BY file_name DESC, line_no DESC) = 1 THEN 'kept'
    ELSE 'duplicate' END AS fate
  FROM repaired),
kept AS (
  SELECT *,
    TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^(\d+):\d+:\d', 1) AS BIGINT) * 3600
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\d+:(\d+)', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(COLUMNS('.*_(dep|arr)$'), '^\d+:\d+:(\d+)', 1) AS BIGINT)
      AS "\0_s"
  FROM judged WHERE fate = 'kept'),
tails AS (
  SELECT tail_number, count(*) AS n,
    unnest(max({'airline_name': airline_name, 'manufacturer': manufacturer, 'model': model}))
  FROM kept JOIN csv_carriers USING (carrier_code) JOIN csv_register USING (tail_number)
  WHERE country = 'United States' GROUP BY tail_number),
models AS (
  SELECT *, manufacturer || ' ' || model || ' (' || n || ')' AS entry FROM tails
  QUALIFY row_number() OVER (PARTITION BY airline_name, model ORDER BY n DESC, tail_number) = 1)

SELECT 0 AS task, place AS line_no, subject,
  CAST((SELECT count(*) FROM judged WHERE fate = subject) AS DOUBLE) AS amount,
  CAST(NULL AS VARCHAR) AS aircraft
FROM (VALUES (1, 'kept'), (2, 'duplicate'), (3, 'quarantined')) fates(place, subject)

UNION ALL
SELECT 1, CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS place,
  origin, count(*), NULL
FROM kept WHERE contains(iso_date, '1994') AND actual_dep <> '' GROUP BY origin QUALIFY place <= 3

UNION ALL
SELECT 2, CAST(row_number() OVER (ORDER BY max(airline_name), carrier_code) AS INTEGER),
  max(airline_name),
  avg(greatest(actual_dep_s - sched_dep_s, 0) + greatest(actual_arr_s - sched_arr_s, 0)) / 60, NULL
FROM kept JOIN csv_carriers USING (carrier_code)
WHERE contains(iso_date, '1994') AND country = 'United States'
  AND sched_dep_s + sched_arr_s + actual_dep_s + actual_arr_s IS NOT NULL
GROUP BY carrier_code

UNION ALL
SELECT 3, CAST(row_number() OVER (ORDER BY airline_name) AS INTEGER), airline_name, NULL,
  '[' || array_to_string(list(entry ORDER BY n DESC, tail_number)[:5], ', ') || ']'
FROM models GROUP BY airline_name
