SELECT airline_name, tail_number FROM filed JOIN us_carriers USING (carrier_code)
