WITH effective AS (
  SELECT * FROM flight_corrections WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY flight_id, changed_at ORDER BY change_id DESC) = 1),
versions AS (
  SELECT * FROM flights
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_type, changed_at), changed_at AS valid_from
  FROM effective WHERE change_type = 'upsert')
SELECT v.*, valid_to, ended_by
FROM versions v LEFT JOIN LATERAL (
  SELECT min(changed_at) AS valid_to, arg_min(change_type, changed_at) AS ended_by
  FROM effective e
  WHERE e.flight_id = v.flight_id AND (v.valid_from IS NULL OR changed_at > v.valid_from)) ON true
