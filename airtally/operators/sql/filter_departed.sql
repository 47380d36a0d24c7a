SELECT * FROM flights WHERE actual_dep <> ''
