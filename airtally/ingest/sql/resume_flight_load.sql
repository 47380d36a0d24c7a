SELECT file_name,
  count(*) FILTER (line_no <> 1 AND len(f) >= 11) AS loaded_lines,
  count(*) FILTER (line_no <> 1 AND len(f) < 11) AS rejected_lines,
  count(DISTINCT f[1]) FILTER (line_no <> 1 AND len(f) >= 11) AS distinct_ids
FROM (SELECT *, string_split(line_text, ',') AS f FROM flight_lines)
GROUP BY file_name
