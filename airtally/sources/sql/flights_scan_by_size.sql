SELECT flight_id, carrier_code, tail_number, size_label
FROM csv_flight_text WHERE tail_number IS NOT NULL
