"""Pipelines for the three standard reports (raw CSV to text) and their related table exports."""
