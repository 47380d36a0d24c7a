"""Readers and column layouts for raw CSV files and stored tables."""
