WITH listed AS (
  SELECT tail_number, unnest(max({'model': model, 'build_year': build_year}))
  FROM register WHERE tail_number <> '' GROUP BY tail_number),
aged AS (
  SELECT *, CASE WHEN regexp_full_match(build_year, '\d{4}')
                 THEN flight_year - TRY_CAST(build_year AS INTEGER) END AS age
  FROM dated JOIN listed USING (tail_number) WHERE delay_s IS NOT NULL)
SELECT model, CASE WHEN age BETWEEN 0 AND 99 THEN age ELSE -1 END AS age_years,
  count(*) AS flights, count(DISTINCT tail_number) AS aircraft,
  avg(delay_s) / 60 AS avg_delay_minutes
FROM aged GROUP BY model, age_years
