WITH used AS (
  SELECT 'carrier' AS key_kind, carrier_code AS key_value, 'not_listed' AS problem FROM filed
  UNION ALL SELECT 'tail', tail_number, 'not_listed' FROM filed
  UNION ALL SELECT 'carrier', carrier_code, 'never_flown' FROM carriers
  UNION ALL SELECT 'tail', tail_number, 'never_flown' FROM register)
SELECT key_kind, key_value, min(used.problem) AS problem, count(*) AS row_count
FROM used GROUP BY key_kind, key_value HAVING count(DISTINCT used.problem) = 1
