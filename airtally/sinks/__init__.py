"""Writers for text and CSV reports, Parquet tables, and incrementally updated tables."""
