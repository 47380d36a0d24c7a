"""Flight traffic analysis: airports, routes and timetables."""
