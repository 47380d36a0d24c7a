WITH legs AS (
  SELECT DISTINCT tail_number, due_s + dep_late_s AS departure,
    departure + actual_block_s AS arrival, origin, destination, due_s
  FROM dated
  WHERE '' NOT IN (tail_number, origin, destination) AND dep_late_s + actual_block_s IS NOT NULL),
stops AS (
  SELECT origin, greatest(departure - due_s, 0) AS delay,
    least(delay, greatest(lag(arrival) OVER tail + 1800 - due_s, 0)) AS inherited
  FROM legs
  WINDOW tail AS (PARTITION BY tail_number ORDER BY departure, arrival, origin, destination, due_s)
  QUALIFY origin = lag(destination) OVER tail AND departure >= lag(arrival) OVER tail)
SELECT origin AS airport, count(*) AS departures, sum(delay) / 60 AS delay_minutes,
  sum(inherited) / 60 AS inherited_minutes,
  sum(inherited) / nullif(sum(delay), 0) AS inherited_share
FROM stops GROUP BY origin
