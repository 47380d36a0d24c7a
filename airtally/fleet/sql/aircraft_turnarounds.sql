WITH legs AS (
  SELECT DISTINCT tail_number, due_s + dep_late_s AS departure,
    departure + actual_block_s AS arrival, origin, destination
  FROM dated
  WHERE '' NOT IN (tail_number, origin, destination) AND dep_late_s + actual_block_s IS NOT NULL),
stops AS (
  SELECT origin, departure - lag(arrival) OVER tail AS ground,
    CASE WHEN ground < 0 THEN 'overlap' WHEN origin <> lag(destination) OVER tail THEN 'break'
         WHEN ground <= 14400 THEN 'turnaround' ELSE 'long' END AS kind
  FROM legs
  WINDOW tail AS (PARTITION BY tail_number ORDER BY departure, arrival, origin, destination))
SELECT origin AS airport, count(*) FILTER (kind = 'overlap') AS overlapping,
  count(*) FILTER (kind = 'break') AS breaks, count(*) FILTER (kind = 'turnaround') AS turnarounds,
  count(*) FILTER (kind = 'long') AS long_stops,
  avg(ground) FILTER (kind = 'turnaround') / 60 AS avg_turnaround_minutes
FROM stops WHERE ground IS NOT NULL GROUP BY origin
