"""Column expressions for raw strings, dates, times and report lines, using only Spark built-ins."""
