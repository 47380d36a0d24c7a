WITH delays AS (
  SELECT *, (greatest(dep_late_s, 0) + greatest(arr_late_s, 0)) / 60 AS delay_minutes
  FROM dated WHERE delay_s IS NOT NULL)
SELECT carrier_code, flight_year,
  CAST(row_number() OVER (
    PARTITION BY carrier_code, flight_year
    ORDER BY delay_minutes DESC, flight_id, flight_date, origin, destination) AS INTEGER) AS place,
  flight_id, flight_day, origin, destination, delay_minutes
FROM delays QUALIFY place <= 10
