SELECT carrier_code, airline_name,
  (SELECT count(*) FROM filed WHERE filed.carrier_code = us_carriers.carrier_code) AS flights
FROM us_carriers
