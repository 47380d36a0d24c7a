SELECT flight_date, origin FROM filed WHERE contains(flight_date, '1994') AND actual_dep <> ''
