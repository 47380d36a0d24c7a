WITH points AS (
  SELECT carrier_code, dep_late_s / 60 AS x, miles AS z, arr_late_s / 60 AS y
  FROM parsed WHERE carrier_code <> '' AND miles IS NOT NULL AND delay_s IS NOT NULL),
fits AS (
  SELECT carrier_code, count(*) AS flights,
    CASE WHEN min(x) < max(x) AND min(z) < max(z) AND 1 - corr(x, z) ^ 2 > 1e-12
         THEN var_pop(x) * var_pop(z) - covar_pop(x, z) ^ 2 END AS determinant,
    (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / determinant
      AS per_dep_minute,
    (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / determinant AS per_mile,
    avg(y) - per_dep_minute * avg(x) - per_mile * avg(z) AS intercept
  FROM points GROUP BY carrier_code HAVING count(*) >= 30)
SELECT carrier_code, flights, intercept, per_dep_minute, per_mile,
  sqrt(avg((y - intercept - per_dep_minute * x - per_mile * z) ^ 2)) AS rmse
FROM fits JOIN points USING (carrier_code) GROUP BY ALL
