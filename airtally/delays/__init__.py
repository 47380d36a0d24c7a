"""Delay analyses by location, time and carrier, using the delay report's definition by default."""
