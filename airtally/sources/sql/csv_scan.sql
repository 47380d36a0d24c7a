SELECT * EXCLUDE (file_name, line_no, size_label)
FROM csv_flight_text WHERE distance IS NOT NULL
