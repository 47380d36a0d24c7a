SELECT airline_name, country, tail_number, manufacturer, model
FROM filed JOIN carriers USING (carrier_code) JOIN register USING (tail_number)
