"""Data quality checks for invalid data and rows that the reports silently drop or double-count."""
