WITH legs AS (
  SELECT carrier_code, due_s AS up, due_s + sched_block_s AS down
  FROM dated WHERE carrier_code <> '' AND sched_block_s > 0),
changes AS (
  SELECT carrier_code, up AS moment, 1 AS change FROM legs
  UNION ALL SELECT carrier_code, down, -1 FROM legs
  UNION ALL SELECT carrier_code, CAST(floor(down / 86400) AS BIGINT) * 86400, 0 FROM legs),
levels AS (
  SELECT carrier_code, moment, CAST(floor(moment / 86400) AS BIGINT) AS day_no,
    sum(sum(change)) OVER (PARTITION BY carrier_code ORDER BY moment) AS under_way
  FROM changes GROUP BY carrier_code, moment)
SELECT carrier_code, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS flight_day,
  CAST(max(under_way) AS BIGINT) AS peak_flights,
  CAST(first(moment ORDER BY under_way DESC, moment) - day_no * 86400 AS INTEGER) AS peak_second
FROM levels WHERE under_way > 0 AND day_no <= DATE '9999-12-31' - DATE '1970-01-01'
GROUP BY carrier_code, day_no
