WITH lines AS (
  SELECT 'flights' AS source, file_name, line_no, line_text,
    unnest(['000110000100', '010100011110', '010000100000', '110000100000']) AS mask
  FROM flight_lines
  UNION ALL SELECT 'airlines', file_name, line_no, line_text, '111' FROM airline_lines
  UNION ALL SELECT 'aircrafts', file_name, line_no, line_text, '101010000' FROM aircraft_lines),
split AS (
  SELECT *, string_split(line_text, ',') AS f, line_no <> 1 AS is_data,
    is_data AND len(f) >= length(rtrim(mask, '0')) AS kept
  FROM lines)
SELECT source, file_name, mask,
  count(*) FILTER (kept) AS kept_lines,
  count(*) FILTER (is_data AND NOT kept) AS dropped_lines,
  count(*) FILTER (kept AND len(f) > length(mask)) AS long_lines,
  CAST(coalesce(
    sum(len(list_filter(f, lambda field, i: field = '' AND mask[i] = '1'))) FILTER (kept), 0)
    AS BIGINT) AS empty_fields
FROM split GROUP BY source, file_name, mask
