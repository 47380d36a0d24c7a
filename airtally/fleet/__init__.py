"""Analyses per aircraft and per model."""
