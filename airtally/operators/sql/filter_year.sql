SELECT * FROM flights WHERE contains(flight_date, '1994')
