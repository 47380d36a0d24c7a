SELECT airline_name, tail_number, manufacturer, model
FROM filed JOIN us_carriers USING (carrier_code) JOIN register USING (tail_number)
