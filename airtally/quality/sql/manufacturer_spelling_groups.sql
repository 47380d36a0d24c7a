WITH RECURSIVE spellings AS (
  SELECT manufacturer, count(*) AS register_rows
  FROM register WHERE manufacturer <> '' GROUP BY manufacturer),
makes AS (
  SELECT DISTINCT manufacturer, model FROM register WHERE manufacturer <> '' AND model <> ''),
reach(manufacturer, other) AS (
  SELECT manufacturer, manufacturer FROM spellings
  UNION
  SELECT reach.manufacturer, b.manufacturer
  FROM reach JOIN makes a ON a.manufacturer = reach.other JOIN makes b ON b.model = a.model)
SELECT own.manufacturer, own.register_rows,
  first(other ORDER BY member.register_rows DESC, other) AS group_name,
  count(*) AS group_spellings, CAST(sum(member.register_rows) AS BIGINT) AS group_rows
FROM spellings own
JOIN reach ON reach.manufacturer = own.manufacturer
JOIN spellings member ON member.manufacturer = reach.other
GROUP BY own.manufacturer, own.register_rows
