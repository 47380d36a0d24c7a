WITH legs AS (
  SELECT carrier_code, origin, destination, due_s AS due_out, due_s + sched_block_s AS due_in,
    due_out + dep_late_s AS left_at, due_in + arr_late_s AS came_at
  FROM dated WHERE delay_s IS NOT NULL AND '' NOT IN (carrier_code, origin, destination)),
inbound AS (
  SELECT *, unnest([floor(due_in / 86400), floor(due_in / 86400) + 1]) AS onward_day FROM legs)
SELECT i.destination AS airport, i.carrier_code, count(*) AS connections,
  count(*) FILTER (o.left_at - i.came_at < 1800) AS missed, missed / connections AS missed_share
FROM inbound i
JOIN legs o ON o.carrier_code = i.carrier_code AND o.origin = i.destination
  AND floor(o.due_out / 86400) = i.onward_day AND o.due_out - i.due_in BETWEEN 1800 AND 10800
GROUP BY i.destination, i.carrier_code
