"""Jobs that load raw files into tables and keep those tables up to date."""
