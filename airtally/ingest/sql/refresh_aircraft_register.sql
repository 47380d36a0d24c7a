WITH stored AS (
  SELECT tail_number, max({'manufacturer': manufacturer, 'model': model}) AS was
  FROM register WHERE tail_number <> '' GROUP BY tail_number),
exported AS (
  SELECT tail_number, max({'manufacturer': manufacturer, 'model': model}) AS now
  FROM csv_register WHERE tail_number <> '' GROUP BY tail_number)
SELECT tail_number,
  CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'retired'
       WHEN was = now THEN 'unchanged' ELSE 'changed' END AS change_kind,
  coalesce(now.manufacturer, was.manufacturer) AS manufacturer,
  coalesce(now.model, was.model) AS model,
  was.manufacturer AS old_manufacturer, was.model AS old_model
FROM stored FULL JOIN exported USING (tail_number)
