WITH RECURSIVE timetable AS (
  SELECT flight_day, origin, destination, sched_dep_s AS leaves,
    sched_dep_s + sched_block_s AS arrives
  FROM dated
  WHERE '' NOT IN (origin, destination) AND origin <> destination AND sched_block_s IS NOT NULL),
journeys(flight_day, airport, hub, arrives) AS (
  SELECT flight_day, destination, origin, arrives FROM timetable
  WHERE origin = (SELECT origin FROM timetable GROUP BY 1 ORDER BY count(*) DESC, origin LIMIT 1)
  UNION
  SELECT j.flight_day, t.destination, j.hub, t.arrives
  FROM journeys j JOIN timetable t
    ON t.flight_day = j.flight_day AND t.origin = j.airport AND t.leaves >= j.arrives + 1800)
SELECT flight_day, airport, hub, min(arrives) AS arrival_second
FROM journeys WHERE airport <> hub GROUP BY flight_day, airport, hub
