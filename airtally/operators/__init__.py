"""Reusable DataFrame transformations for the reports and analyses."""
