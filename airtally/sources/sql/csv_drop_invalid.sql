SELECT file_name, line_no, flight_date, origin, actual_dep
FROM csv_flight_text WHERE actual_dep IS NOT NULL
